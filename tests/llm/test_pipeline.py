"""Stage-by-stage tests for the corpus pipeline. All toxic text and secrets are synthetic."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from changeflow.storage import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.support import add_file, make_df

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    texts = {
        doc_id: generate_text(80, doc_id) + (" You zorgwax." if doc_id % 5 == 0 else "")
        for doc_id in range(300)
    }
    texts |= {
        301: texts[1],
        302: texts[2] + " More.",
        303: "Set password = hunter2hunter2 now.",
        304: None,
        306: "",
    }
    rows = [
        (doc_id, text, None, "web" if doc_id < 270 else None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    add_file(
        tmp_path / "labels.parquet",
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)],
        LABELS_SCHEMA,
    )

    df = input_df = with_conflicting_columns(
        make_df(spark, [*rows, rows[3]], DOCUMENTS_SCHEMA)
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_df.dtypes
        df = materialize(stage(spark, df, str(tmp_path)))
        outputs[name] = records(df)

    def get_doc_ids(stage_name):
        return sorted(row["doc_id"] for row in outputs[stage_name])

    non_toxic_ids = [doc_id for doc_id in texts if doc_id % 5]
    assert get_doc_ids("toxicity") == sorted([*non_toxic_ids, 3])
    assert (
        get_doc_ids("near_dedup")
        == get_doc_ids("secret_scan")
        == [doc_id for doc_id in non_toxic_ids if doc_id not in (301, 302)]
    )
    redacted = [
        (row["text"], row["n_chars"])
        for row in outputs["secret_scan"]
        if row["text"] != texts[row["doc_id"]]
    ]
    assert redacted == [("Set password = [REDACTED] now.", 30)]
    counts_before, counts_after = (
        Counter(row["source"] for row in outputs[stage])
        for stage in ("secret_scan", "mixing")
    )
    assert (
        counts_after["web"] < counts_before["web"]
        and counts_after[None] == 2 * counts_before[None]
    )
    assert get_doc_ids("packing") == get_doc_ids("mixing")
    assert (
        df.groupBy("sequence_id")
        .agg(F.sum("length").alias("tokens"))
        .where("tokens > 4096")
        .isEmpty()
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    add_file(tmp_path / "documents.parquet", [], DOCUMENTS_SCHEMA)
    add_file(tmp_path / "labels.parquet", [], LABELS_SCHEMA)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
