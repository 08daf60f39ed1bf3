import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from dugout.llm.documents import read_corpus
from dugout.llm.secret_scan import SecretScanner
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text


def collect_stage_tables(spark, data_dir, out_dir):
    corpus_pipeline.run(spark, data_dir, out_dir)
    tables = [
        spark.read.parquet(f"{out_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    assert all(
        table.dtypes == read_corpus(spark, data_dir).dtypes for table in tables[:-1]
    )
    return [table.collect() for table in tables]


def test_each_stage_transforms_previous_stage_output(spark, sample_dir, ids_of, out):
    filtered, deduped, masked, mixed, packed = collect_stage_tables(
        spark, sample_dir, out
    )
    labels = dict(
        read_corpus(spark, sample_dir, "labels").select("doc_id", "quality").collect()
    )
    before = Counter(labels.values())
    after = Counter(labels.get(row.doc_id) for row in filtered)
    assert after[1] >= 0.98 * before[1] and after[0] <= 0.05 * before[0]

    assert set(deduped) < set(filtered) and len({row.text for row in deduped}) == len(
        deduped
    )

    secret_free = {row for row in deduped if not SecretScanner().spans(row.text)}
    assert len(masked) == len(deduped) and secret_free < set(masked)
    assert all(
        not SecretScanner().spans(row.text) and row.n_chars == len(row.text)
        for row in masked
    )

    n_words, n_mixed_words = (
        sum(len(row.text.split()) for row in rows) for rows in (masked, mixed)
    )
    assert set(mixed) < set(masked) and n_mixed_words == pytest.approx(
        1.5 * n_words, rel=0.01
    )

    assert sum(row.length for row in packed) == sum(
        len(ids_of(row.text)) for row in mixed
    )


def test_sequence_packing_preserves_tokens_at_correct_offsets(spark, ids_of):
    texts = {n: generate_text(n, 40 * n) for n in range(20)}
    packed = corpus_pipeline.pack_sequences(
        spark, make_documents_df(spark, texts.items()), ""
    ).collect()
    sequences = defaultdict(list)
    tokens_by_doc = defaultdict(list)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == len(sequences[row.sequence_id])
        assert row.ids_crc32 == zlib.crc32(row.ids)
        sequences[row.sequence_id] += np.frombuffer(row.ids, "<u4").tolist()
    for row in sorted(packed, key=lambda row: row.piece):
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert tokens_by_doc == {n: ids_of(text) for n, text in texts.items()}
    assert max(map(len, sequences.values())) == 1024


def test_does_not_overwrite_existing_output(spark, tmp_path):
    (tmp_path / "secret_scan").write_text("earlier")
    with pytest.raises(FileExistsError, match="secret_scan"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["earlier"]


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_all_stages_handle_empty_and_edge_case_input(
    spark, tokenizer_dir, tmp_path, out, rows
):
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", lit(None).cast("bigint")
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.sql("SELECT 904L AS doc_id, 1 AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    filtered, deduped, masked, mixed, packed = collect_stage_tables(
        spark, str(tmp_path), out
    )
    assert len(filtered) == len(rows) and len(deduped) == len(masked) == (
        9 if rows else 0
    )
    packed_doc_ids = [row.doc_id for row in packed if row.piece == 0]
    assert Counter(packed_doc_ids) == Counter(row.doc_id for row in mixed)
