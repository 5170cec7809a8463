"""Console sessions against rows worked out by hand; all lines are made up."""

from streamtally.operators import sessions

SCHEMA = "session_id long, seq long, line string, typed_at timestamp"
LINES = [(1, 0, "Exit", None), (1, 1, " exit", None), (1, 2, "exit", None), (1, 3, "exit", None),
         (1, 4, "late", None), (1, 1, " exit", None), (2, 0, "", None), (2, 1, "exit.", None),
         (3, 0, "exit", None)]


def test_lines_stop_at_the_first_exact_exit(spark):
    sent = sessions.lines_to_send(spark.createDataFrame(LINES, SCHEMA)).collect()
    assert sorted((r.session_id, r.seq, r.value) for r in sent) == [
        (1, 0, "Exit"), (1, 1, " exit"), (2, 0, ""), (2, 1, "exit.")]


def test_summary_names_the_first_exit(spark):
    rows = sessions.session_summary(spark.createDataFrame(LINES, SCHEMA)).collect()
    assert {r.session_id: (r.lines_received, r.lines_sent, r.sentinel_seq, r.blank_lines_sent)
            for r in rows} == {1: (5, 2, 2, 0), 2: (2, 2, None, 1), 3: (1, 0, 0, 0)}


def test_no_join_gathers_a_whole_session(spark):
    lines = sessions.lines_to_send(spark.createDataFrame(LINES, SCHEMA))
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and all("_block" in line for line in joins)
