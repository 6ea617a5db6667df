"""End-to-end pipeline tests that check each stage against the previous stage's output."""

import hashlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from realmscope.llm.mixing import build_pfair_schedule
from tests.llm.corpora import documents, make_edge_case_rows, prose, sort_rows


def test_each_stage_removes_only_expected_rows(spark, tmp_path, out_dir):
    sources = ["hot"] * 120 + [f"source{n}" for n in range(12)] * 16
    langs = ["north", "south"] * len(sources)
    clean_rows = [
        (n, prose(n, 600, langs[n]), langs[n], source)
        for n, source in enumerate(sources)
    ]
    duplicate = (1_000, *clean_rows[0][1:])
    near_duplicate = (
        1_001,
        clean_rows[2][1].replace(" ", "\n").replace("k", "K"),
        *clean_rows[2][2:],
    )
    docs_df = documents(
        spark, [*clean_rows, duplicate, near_duplicate, *make_edge_case_rows()]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    encoded_rows = corpus_pipeline.run(spark, str(tmp_path), out_dir).collect()

    stage_dfs = [
        docs_df,
        *(spark.read.parquet(f"{out_dir}/{n}") for n, _ in corpus_pipeline.STAGES[:-1]),
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    stage_rows = [Counter(df.collect()) for df in stage_dfs]
    assert all(after <= before for before, after in zip(stage_rows, stage_rows[1:]))
    unidentified, duplicates, near_duplicates, surplus = (
        list((before - after).elements())
        for before, after in zip(stage_rows, stage_rows[1:])
    )
    assert {9001, 9002, 9003, 9004} <= {row.doc_id for row in unidentified}
    assert all(len(row.text or "") < 30 for row in unidentified)
    assert Counter(row.doc_id for row in duplicates) == Counter(
        [0, 9008, None, -(2**63)]
    )
    assert [row.doc_id for row in near_duplicates] == [1_001]
    # With 14 sources, each is capped at 1/7 of the rows, with a tolerance of two blocks.
    assert {row.source for row in surplus} == {"hot"}
    assert 0 <= 120 - len(surplus) - stage_rows[-2].total() / 7 <= 8
    assert sort_rows(spark.read.parquet(f"{out_dir}/surplus").collect()) == sort_rows(
        surplus
    )

    digests = [
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest())
        for row in stage_rows[-1]
    ]
    assert sort_rows(
        (row.doc_id, row.decoded_sha256) for row in encoded_rows
    ) == sort_rows(digests)


def test_encoded_files_and_rows_follow_weighted_mix_order(spark, tmp_path, out_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(n, prose(n, 20 + n**2 % 300), None, "ab"[n % 2]) for n in range(320)]
    documents(session, rows).write.parquet(str(tmp_path / "documents.parquet"))
    encoded_rows = corpus_pipeline.run(
        session, str(tmp_path), out_dir, {"a": 2, "b": 1}
    ).collect()

    schedule_df = build_pfair_schedule(documents(spark, rows), {"a": 2, "b": 1}).filter(
        "in_mix"
    )
    expected = [row.doc.doc_id for row in schedule_df.orderBy("slot", "rank").collect()]
    assert [n % 2 for n in expected] == ([0] * 8 + [1] * 4) * 20
    assert [(row.position, row.doc_id) for row in encoded_rows] == list(
        enumerate(expected)
    )
    files = sorted(Path(out_dir, "bpe_encoding").glob("*.parquet"))
    assert [
        n for file in files for n in pq.read_table(file)["doc_id"].to_pylist()
    ] == expected
    assert len(files) > 4 and spark.read.parquet(f"{out_dir}/surplus").count() == 80


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_later_stages_accept_rows_rejected_by_first_stage(spark, stage):
    docs_df = documents(spark, [(None, None)])
    assert [row.doc_id for row in stage(spark, docs_df, "unused").collect()] == [None]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_restores_arrow_batch_limit_on_success_and_failure(
    spark, tmp_path, monkeypatch
):
    documents(spark, [(1, "text")]).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    session = spark.newSession()
    session.conf.set(corpus_pipeline.ARROW_BATCH_BYTES_KEY, "9m")
    assert corpus_pipeline.run(session, str(tmp_path)).count() == 1
    assert session.conf.get(corpus_pipeline.ARROW_BATCH_BYTES_KEY) == "9m"

    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    with pytest.raises(FileNotFoundError):
        corpus_pipeline.run(session, str(tmp_path))
    assert session.conf.get(corpus_pipeline.ARROW_BATCH_BYTES_KEY) == "9m"
