"""Merging new counts into the stored table of word totals."""

from streamtally.operators import changelog as cl
from streamtally.schemas import WORD_TOTALS
from streamtally.session import new_run_dir
from streamtally.sources.channels import VersionedTable


def test_merges_add_up_and_repeat_without_effect(spark):
    table = VersionedTable(spark, new_run_dir(spark, "test-word-totals"), WORD_TOTALS)

    def held():
        return sorted((r.word, r["count"]) for r in table.read().collect())

    table.merge(spark.createDataFrame([("a", 2), ("", 1)], WORD_TOTALS), lambda _, totals: totals)
    new = spark.createDataFrame([("a", 3), ("b", 1)], WORD_TOTALS)
    assert table.merge(new, cl.merge_totals, batch_id=0)
    assert held() == [("", 1), ("a", 5), ("b", 1)]
    assert not table.merge(new, cl.merge_totals, batch_id=0)
    assert table.merge(spark.createDataFrame([], WORD_TOTALS), cl.merge_totals, batch_id=1)
    assert held() == [("", 1), ("a", 5), ("b", 1)]
