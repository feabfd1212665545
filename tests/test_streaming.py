"""Streaming results must match batch results regardless of batching, arrival order or restarts."""

import random

import pytest

from spendscope import schemas
from spendscope.errors import ConfigurationError
from spendscope.plans.churn_scores import churn_scoring
from spendscope.streaming import jobs
from spendscope.streaming.follow import STREAMS, follow_stream
from tests.awkward import generate_edge_case_rows
from tests.builders import AS_OF, customer, days_ago, transaction, update, write_file
from tests.compare import assert_same_rows, rows


class StreamHarness:
    """Writes input files for a stream and runs it with a new job instance each time."""

    def __init__(self, spark, stream, folder, **options):
        self.spark = spark
        self.stream = stream
        self.folder = folder
        period = STREAMS[stream].report_period(AS_OF)
        self.options = {
            "as_of": AS_OF,
            "since": period.first,
            "until": period.last,
            **options,
        }
        self.table = STREAMS[stream].source
        self.deliveries = 0

    def deliver(self, records):
        self.deliveries += 1
        write_file(
            self.folder / "landing" / f"{self.deliveries}.parquet", self.table, records
        )

    def run(self):
        dirs = str(self.folder / "landing"), str(self.folder / "output")
        return follow_stream(
            self.spark, self.stream, *dirs, files_per_batch=1, **self.options
        )

    def forget_commit(self, batch_id):
        """Delete the batch's commit log entry to simulate a crash just after the sink write."""
        commits_dir = self.folder / "output" / "checkpoint" / "commits"
        (commits_dir / str(batch_id)).unlink()
        (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)

    def run_through_interruptions(self):
        records = generate_edge_case_rows(AS_OF)[self.table.name]
        random.Random(0).shuffle(records)
        self.deliver(records[0::3])
        self.run()
        self.forget_commit(0)
        self.deliver(records[1::3])
        self.deliver(records[2::3])
        return self.run()


def test_streaming_scores_match_batch_scores(spark, awkward_dir, trained, tmp_path):
    dirs = {"source_dir": awkward_dir, "model_dir": trained.store.path}
    streamed_df = StreamHarness(
        spark, "churn_scoring", tmp_path, **dirs
    ).run_through_interruptions()
    batch_df = churn_scoring(spark, **dirs)
    assert_same_rows(rows(streamed_df), rows(batch_df, *streamed_df.columns))


def test_late_arriving_row_merges_two_activity_spells(spark, tmp_path):
    harness = StreamHarness(spark, "activity_spells", tmp_path)
    harness.deliver([transaction(age=130), transaction(age=10)])
    assert sorted(rows(harness.run(), "spell_end", "lapsed")) == [
        (days_ago(130), True),
        (days_ago(10), False),
    ]
    harness.deliver([transaction(age=70)])
    assert rows(harness.run()) == [(1, days_ago(130), days_ago(10), 3, 30, False)]


def test_running_query_updates_output_as_files_arrive(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = jobs.MonthlyPerformance(spark, str(tmp_path / "output"))
    query = job.start(job.arrivals(str(landing_dir)), every="100 milliseconds")
    try:
        for file_count, (customer_id, customer_count) in enumerate(
            [(1, 1), (1, 1), (2, 2)], 1
        ):
            staged_file = tmp_path / f"{file_count}.parquet"
            write_file(
                staged_file, schemas.CARD_TRANSACTIONS, [transaction(customer_id)]
            )
            (landing_dir / staged_file.name).hardlink_to(staged_file)
            query.processAllAvailable()
            assert rows(job.result()) == [
                ("2024-11", 10 * file_count, 10.0, file_count, customer_count)
            ]
    finally:
        query.stop()


@pytest.mark.parametrize("stream", ["segment_daily_spend", "churn_scoring"])
def test_streams_with_static_tables_require_source_dir(spark, tmp_path, stream):
    with pytest.raises(ConfigurationError, match="source"):
        StreamHarness(spark, stream, tmp_path).run()


def test_rejects_restart_with_different_period(spark, tmp_path):
    harness = StreamHarness(spark, "transactions_processed", tmp_path)
    harness.deliver([transaction()])
    harness.run()
    with pytest.raises(ConfigurationError, match="from 2023-11-16 through 2024-11-15"):
        StreamHarness(
            spark, "transactions_processed", tmp_path, until=days_ago(-1)
        ).run()


def test_unbounded_stream_keeps_future_rows_and_resumes_with_later_as_of(
    spark, tmp_path
):
    harness = StreamHarness(spark, "customer_stats", tmp_path)
    harness.options = {"as_of": AS_OF, "partitions": 2}
    harness.deliver([transaction(age=0), transaction(age=-1), transaction(age=None)])
    assert rows(harness.run(), "transaction_count", "recency_days") == [(2, -1)]
    harness.options["as_of"] = days_ago(-5)
    harness.deliver([transaction(age=-2)])
    assert rows(harness.run(), "transaction_count", "recency_days") == [(3, 3)]


def test_sets_state_partitions_without_changing_session_config(spark, tmp_path):
    harness = StreamHarness(spark, "activity_spells", tmp_path, partitions=2)
    harness.deliver([transaction()])
    harness.run()
    assert (
        len(list((tmp_path / "output" / "checkpoint" / "state" / "0").glob("[0-9]*")))
        == 2
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
