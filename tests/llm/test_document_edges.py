"""Odd documents and tables that once broke an operator."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from sedge.llm import (language, line_duplicates, packing, token_counts, tokens,
                       web_archives)
from tests.llm.rows import prose, table


@pytest.mark.parametrize("text", ["a <|endoftext|> b", "<|endoftext|><|endoftext|>é", "a" + " " * 1_000_000 + "b", "\n" * 1_200_000, " " * 150_000 + "x"])
def test_tokens_of_added_tokens_and_long_white_space(text):
    vocabulary = tokens.default_vocabulary()
    known = Tokenizer.from_file(vocabulary).encode(text, add_special_tokens=False).ids
    assert tokens.encode(vocabulary, text).tolist() == known
    assert tokens.token_bytes(vocabulary)[known].sum() == len(text.encode())


def test_long_white_space_is_packed_and_counted(spark):
    docs = table(spark, ["a" + " " * 1_000_000 + "b", "c <|endoftext|> d"])
    vocabulary = tokens.default_vocabulary()
    counts = token_counts.section_tokens(docs, vocabulary).groupBy("doc_id").agg(F.sum("n_tokens")).collect()
    packed = packing.pack_documents(docs).groupBy("doc_id").agg(F.sum("length")).collect()
    assert {i: n + 1 for i, n in counts} == dict(map(tuple, packed))


def test_archives_take_any_page_id_and_a_capture_time(spark, tmp_path):
    times = {-5: dt.datetime(2020, 2, 3, 4, 5, 6), 1 << 60: None, (1 << 63) - 1: dt.datetime(2031, 1, 1)}
    pages = spark.createDataFrame([(i, "http://a.test/", f"page {i}", t) for i, t in times.items()],
                                  "page_id long, url string, html string, captured_at timestamp")
    for given in (pages, pages.drop("captured_at")):
        folder = tmp_path / str(len(given.columns))
        folder.mkdir()
        rows = web_archives.read_runs(web_archives.write_archives(given, str(folder))).collect()
        assert {r.page_id for r in rows} == set(times)
        if "captured_at" in given.columns:
            assert all(r.captured_at == times[r.page_id] for r in rows if times[r.page_id])


def test_line_removal_keeps_columns_of_any_name(spark):
    docs = table(spark, [prose(1), prose(1) + "\n" + prose(2)]).withColumn("gone_doc_id", F.lit(1)).withColumn("gone_lines", F.lit("x")).withColumn("gone", F.lit(2))
    rows = line_duplicates.drop_repeated_lines(docs).collect()
    assert {r.doc_id: (r.text, r.gone_doc_id, r.gone_lines, r.gone) for r in rows} == {0: (prose(1), 1, "x", 2), 1: (prose(2), 1, "x", 2)}
