"""The low-quality texts and the credential in these tests are synthetic."""

from random import Random

import corpus_pipeline
from parcelreach.workspace import snapshot
from tests.llm.corpus import prose, sorted_rows, write_documents, write_table


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(13)
    clean = [(i, prose(rng, rng.randint(40, 300))) for i in range(60)] + [
        (None, prose(rng, 40_000))
    ]
    low_quality = [(i, "$$$ ".join(prose(rng, 100).split())) for i in range(100, 120)]
    passage = prose(rng, 120)
    contexts = [prose(rng, 150) for _ in range(3)]
    duplicates = [
        (200, clean[0][1]),
        (201, clean[1][1].replace(" ", "  ", 1)),
        clean[2],
    ]
    overlapping = [
        (300, f"{contexts[0]} <{passage}"),
        (301, f"{passage}> {contexts[1]}"),
    ]
    with_secret = [(400, f"{contexts[2]} password=made.up.1")]
    labelled = clean[:40] + low_quality[:12]
    write_table(
        tmp_path,
        "labels",
        doc_id=[i for i, _ in labelled],
        quality=[int(i < 100) for i, _ in labelled],
    )
    data_dir = write_documents(
        tmp_path,
        [
            *clean,
            *low_quality,
            *duplicates,
            *overlapping,
            *with_secret,
            (500, None),
            (501, ""),
        ],
    )
    trimmed = [(300, f"{contexts[0]} <"), (301, f"> {contexts[1]}")]
    redacted = [(400, f"{contexts[2]} password=[REDACTED]")]
    expected_by_stage = [
        clean + rest
        for rest in (
            duplicates + overlapping + with_secret,
            overlapping + with_secret,
            trimmed + with_secret,
            trimmed + redacted,
        )
    ]

    colliding_cols = [
        f"7 AS {name}"
        for name in ("row", "host", "keep", "key", "fingerprint", "length", "result")
    ]
    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet").selectExpr(
        "*", *colliding_cols
    )
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = snapshot(stage(spark, docs, data_dir))
        rows = docs.collect()
        assert docs.dtypes == input_df.dtypes
        assert sorted_rows(row[:2] for row in rows) == sorted_rows(expected)
        assert all(row.n_chars == len(row.text) and set(row[5:]) == {7} for row in rows)
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert sorted_rows(
        packed_df.filter("piece = 0").select("doc_id").collect()
    ) == sorted_rows(row[:1] for row in expected_by_stage[-1])


def test_removes_repeated_passages_over_fifty_words_regardless_of_byte_length(
    spark, tmp_path
):
    rng = Random(14)
    long_enough = [
        prose(rng, 51),
        " ".join(rng.choices("abcdefgh", k=51)),
        "".join(rng.choices("xyz", k=400)),
    ]
    too_short = [prose(rng, 50), "".join(rng.choices("uvw", k=399))]
    assert len(long_enough[0].encode()) < 400
    rows = list(
        enumerate(
            template.format(passage)
            for passage in long_enough + too_short
            for template in ("<{}>", "[{}]")
        )
    )
    data_dir = write_documents(tmp_path, rows)
    deduplicated_df = corpus_pipeline.cut_repeated_passages(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    assert sorted_rows(row[:2] for row in deduplicated_df.collect()) == sorted_rows(
        [*enumerate(["<>", "[]"] * 3), *rows[6:]]
    )


def test_later_stages_handle_edge_case_rows_in_isolation(spark, tmp_path):
    long_text = prose(Random(15), 200)
    retained_rows = [(1, None), (2, ""), (3, "short"), (3, "short"), (None, "no id")]
    data_dir = write_documents(
        tmp_path, [*retained_rows, (4, long_text), (4, long_text)]
    )
    colliding_cols = [
        f"7 AS {name}"
        for name in ("before", "covered", "rest", "clean", "piece", "offset")
    ]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").selectExpr(
        "*", *colliding_cols
    )
    deduplicated, redacted, packed = (
        stage(spark, docs, data_dir).collect()
        for _, stage in corpus_pipeline.STAGES[2:]
    )
    assert sorted_rows(deduplicated) == sorted_rows(
        row for row in docs.collect() if row.doc_id != 4
    )
    assert sorted_rows(redacted) == sorted_rows(docs.collect())
    assert sorted_rows((row.doc_id, row.length == 1) for row in packed) == sorted_rows(
        (r[0], not r[1]) for r in redacted
    )


def test_empty_table(spark, tmp_path):
    write_table(tmp_path, "labels", doc_id=[1], quality=[1])
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
