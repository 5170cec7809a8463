from pyspark.sql import functions as F

from streamtally.plans import corpus
from tests.compare import assert_same_rows, duck_connection


def test_word_count_matches_reference_sql(spark, sf_mid):
    con = duck_connection(sf_mid)
    assert_same_rows(corpus.word_count(spark, sf_mid), con, corpus.WORD_COUNT_SQL)


def test_word_count_on_odd_rows(spark, sf_odd):
    con = duck_connection(sf_odd)
    assert_same_rows(corpus.word_count(spark, sf_odd), con, corpus.WORD_COUNT_SQL)


def test_cleanse_text_positions(spark, sf_small):
    con = duck_connection(sf_small)
    assert_same_rows(corpus.cleanse_text(spark, sf_small), con, corpus.CLEANSE_TEXT_SQL)


def test_word_count_law_sum_equals_token_rows(spark, sf_small):
    total = corpus.word_count(spark, sf_small).agg(F.sum("count")).first()[0]
    assert total == corpus.cleanse_text(spark, sf_small).count()


def test_document_term_counts(spark, sf_small):
    con = duck_connection(sf_small)
    assert_same_rows(corpus.document_term_counts(spark, sf_small), con,
                     corpus.DOCUMENT_TERM_COUNTS_SQL)


def test_record_encode(spark, sf_small):
    con = duck_connection(sf_small)
    assert_same_rows(corpus.record_encode(spark, sf_small), con, corpus.RECORD_ENCODE_SQL)


def test_record_codec_round_trip(spark, sf_small):
    con = duck_connection(sf_small)
    assert_same_rows(corpus.record_codec(spark, sf_small), con, corpus.RECORD_CODEC_SQL)
    bad = corpus.record_codec(spark, sf_small).where(
        (F.col("decoded_word") != F.col("word")) | (F.col("decoded_count") != F.col("count")))
    assert bad.count() == 0


# Documents edited to carry every tokenizer edge case: dashes between words,
# doubled tabs, blank and space-only lines, capitals with quotes and a
# trailing tab, carriage returns.  The edits are made up for the test.
_DIRTY_SQL = """
CREATE OR REPLACE VIEW documents AS
SELECT doc_id, CASE doc_id % 8
    WHEN 0 THEN replace(text, ', ', ' - ')
    WHEN 1 THEN replace(text, '. ', chr(9) || chr(9))
    WHEN 2 THEN replace(text, chr(10), ' ' || chr(10) || chr(10))
    WHEN 3 THEN ' "ŻÓŁW": ' || text || ' ?! ' || chr(9) || chr(10)
    WHEN 4 THEN replace(text, chr(10), chr(13) || chr(10) || ' ' || chr(10))
    ELSE text END AS text
FROM read_parquet('{path}')
"""


def _dirty(docs):
    text = F.col("text")
    case = (F.when(F.col("doc_id") % 8 == 0, F.replace(text, F.lit(", "), F.lit(" - ")))
            .when(F.col("doc_id") % 8 == 1, F.replace(text, F.lit(". "), F.lit("\t\t")))
            .when(F.col("doc_id") % 8 == 2, F.replace(text, F.lit("\n"), F.lit(" \n\n")))
            .when(F.col("doc_id") % 8 == 3, F.concat(F.lit(' "ŻÓŁW": '), text, F.lit(" ?! \t\n")))
            .when(F.col("doc_id") % 8 == 4, F.replace(text, F.lit("\n"), F.lit("\r\n \n")))
            .otherwise(text))
    return docs.select("doc_id", case.alias("text"))


def test_word_count_on_dirty_documents(spark, sf_mid, tmp_path):
    import os
    from streamtally.operators import counts, text
    docs = _dirty(spark.read.parquet(os.path.join(sf_mid, "documents.parquet")))
    got = counts.count_words(text.explode_words(docs, "text", []))
    positioned = counts.count_words(text.cleanse_documents(docs))
    con = duck_connection(sf_mid)
    con.execute(_DIRTY_SQL.format(path=os.path.join(sf_mid, "documents.parquet")))
    assert_same_rows(got, con, corpus.WORD_COUNT_SQL)
    assert_same_rows(positioned, con, corpus.WORD_COUNT_SQL)
    empty = got.where(F.col("word") == "").first()
    assert empty is not None and empty["count"] > 0
