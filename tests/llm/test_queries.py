"""Test the query jobs and the pipeline on the sample corpus."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from squadledger.llm import duckdb_sql, queries
from squadledger.llm.tables import Corpus
from tests.compare import assert_matches_sql, run_sql
from tests.helpers import row_multiset
from tests.llm.corpora import collect_records, with_clashing_columns

SQL_BY_QUERY = {
    queries.exact_duplicate_groups: duckdb_sql.EXACT_DUPLICATE_GROUPS_SQL,
    queries.near_duplicate_components: duckdb_sql.NEAR_DUPLICATE_COMPONENTS_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_QUERY, ids=lambda job: job.__name__)
def test_results_match_sql(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), SQL_BY_QUERY[job], sample_dir)


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    held_out_df = queries.document_languages(spark, sample_dir).filter("held_out")
    confusion_matrix = row_multiset(
        held_out_df.join(Corpus(spark, sample_dir).documents, "doc_id"),
        "lang",
        "lang_pred",
    )
    assert (
        sum(n for (label, pred), n in confusion_matrix.items() if label == pred)
        > 0.98 * confusion_matrix.total()
    )


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path):
    source_df = Corpus(spark, sample_dir).documents
    edge_cases = [(-1, None, None, None, None), (None, "1 2 3", "en", "src0", 5)]
    df = with_clashing_columns(
        source_df.union(source_df.limit(3)).union(
            spark.createDataFrame(edge_cases, source_df.schema)
        )
    )
    columns, stage_outputs = df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == columns
        stage(spark, df, sample_dir).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        df = Corpus(spark, f"{tmp_path}/{name}").documents
        stage_outputs.append(collect_records(df))
    filtered, exact_deduped, near_deduped, mixed, packed = stage_outputs

    def count_ids(rows: list[dict]) -> Counter:
        return Counter(row["doc_id"] for row in rows if row.get("kept", True))

    def count_words(rows: list[dict]) -> int:
        return sum(len(row["text"].split()) for row in rows)

    assert count_ids(filtered).keys() <= row_multiset(source_df, "doc_id").keys()
    assert len(count_ids(filtered)) >= 0.998 * source_df.count()
    for output, sql, (prev_stage, _) in zip(
        (exact_deduped, near_deduped), SQL_BY_QUERY.values(), corpus_pipeline.STAGES
    ):
        assert count_ids(output) == Counter(
            set(count_ids(run_sql(sql, f"{tmp_path}/{prev_stage}").to_pylist()))
        )
    assert count_ids(mixed).keys() < count_ids(near_deduped).keys()
    assert max(count_ids(mixed).values()) in (2, 3)
    assert count_words(mixed) == pytest.approx(count_words(near_deduped), abs=10)
    assert all(row["n_chars"] == len(row["text"]) for row in mixed)
    assert count_ids([row for row in packed if row["piece"] == 0]) == count_ids(mixed)
    token_capacity = queries.SEQUENCE_LENGTH * len(
        {row["sequence_id"] for row in packed}
    )
    assert (
        0.98 * token_capacity < sum(row["length"] for row in packed) <= token_capacity
    )


def test_pipeline_handles_empty_corpus(spark, sample_dir, tmp_path):
    empty_df = Corpus(spark, sample_dir).documents.filter(F.lit(False))
    empty_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
