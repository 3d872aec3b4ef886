"""Test that incremental updates avoid redundant scans and shuffles. All play data is synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from lastfive.archive.play_archive import PlayArchive
from lastfive.archive.score_store import IncrementalScorer
from lastfive.operators.partitions import TASK_ROWS_SETTING
from lastfive.operators.sequences import MAX_GROUP_ROWS_SETTING
from lastfive.scoring.situations import is_late_period
from lastfive.sources.schemas import PLAY_COLUMNS, TABLES, to_ddl
from lastfive.streaming.ingest import PlayIngest
from lastfive.streaming.scores import StreamingLeaderboard
from tests.comparing import collect_sorted_rows
from tests.test_archive import make_dunk_row
from tests.test_task_sizes import get_max_task_fraction


class RowReadCounter:
    """Count rows read from instrumented DataFrames and tables using a Spark accumulator."""

    def __init__(self, spark):
        self._total = spark.sparkContext.accumulator(0)

    @property
    def rows(self):
        return self._total.value

    def watch(self, df):
        accumulator = self._total
        count_row_udf = F.udf(
            lambda _: accumulator.add(1) is None, "boolean", useArrow=False
        )
        return df.where(count_row_udf.asNondeterministic()(df.columns[0]))

    def watch_table(self, table):
        original_load = table._load
        table._load = lambda paths: self.watch(original_load(paths))


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Capture the physical plan of each Parquet write."""
    original_write = DataFrameWriter.parquet
    plans = []

    def write_spy(writer, path):
        writer._df.explain()
        plans.append(capsys.readouterr().out)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return plans


def test_ingest_scans_batch_twice_and_archive_once_with_one_shuffle(
    spark, tmp_path, written_plans
):
    job = PlayIngest(spark, str(tmp_path))
    feed_counter = RowReadCounter(spark)
    archive_counter = RowReadCounter(spark)
    rows = [
        make_dunk_row(game_id, eventnum, "2", 7)
        for game_id in range(20)
        for eventnum in range(3)
    ]
    plays_df = spark.createDataFrame(rows, to_ddl(job.table.columns))
    job._take_batch(plays_df.where("eventnum = 0"), 0)
    archive_counter.watch_table(job.table)
    job._take_batch(feed_counter.watch(plays_df), 1)
    assert (feed_counter.rows, archive_counter.rows) == (2 * 60, 20)
    assert written_plans[-1].count("Exchange") == 1
    assert len(list(tmp_path.glob("plays/batch=1/*/bucket=*/*.parquet"))) == 4
    assert collect_sorted_rows(job.plays()["game_id", "eventnum"]) == [
        divmod(n, 3) for n in range(60)
    ]


@pytest.mark.parametrize("max_group_rows", [1, 100])
def test_ingest_handles_null_keys_conflicting_duplicates_and_empty_batch(
    spark, tmp_path, set_conf, max_group_rows
):
    set_conf(MAX_GROUP_ROWS_SETTING, max_group_rows)
    job = PlayIngest(spark, str(tmp_path))
    null_key_row = make_dunk_row(1, None, None, 7)
    first_batch = [
        make_dunk_row(1, 1, "2", 7),
        make_dunk_row(1, 1, None, 7),
        make_dunk_row(1, 1, "", 7),
        null_key_row,
    ] * 2
    later_batch = [
        make_dunk_row(1, 1, "9", 7),
        make_dunk_row(1, 2, None, None),
        null_key_row,
    ]
    for batch_id, rows in enumerate([first_batch, [], later_batch, later_batch[:2]]):
        job._take_batch(
            spark.createDataFrame(rows, to_ddl(job.table.columns)), batch_id
        )
    assert collect_sorted_rows(
        job.table.read()["batch", "game_id", "eventnum", "scoremargin"]
    ) == [
        (0, 1, 1, ""),
        (0, 1, 1, "2"),
        (0, 1, 1, None),
        (0, 1, None, None),
        (2, 1, 2, None),
        (2, 1, None, None),
    ]
    with pytest.raises(PySparkException):
        job._take_batch(
            spark.createDataFrame(
                [make_dunk_row(None, 1, "2", 7)], to_ddl(job.table.columns)
            ),
            4,
        )


def test_ingest_distributes_skewed_game_across_tasks(spark, tmp_path, set_conf):
    set_conf(MAX_GROUP_ROWS_SETTING, 100)
    set_conf(TASK_ROWS_SETTING, 100)
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1_000)
    job = PlayIngest(spark, str(tmp_path))
    rows = [make_dunk_row(1, n, "2", 7) for n in range(2_000)]
    job._take_batch(spark.createDataFrame(rows, to_ddl(job.table.columns)), 0)
    assert job.plays().count() == 2_000
    assert get_max_task_fraction(job.plays(), F.input_file_name) < 1 / 6


def test_late_period_filter_prunes_archive_scan(spark, tmp_path, set_conf):
    set_conf("parquet.page.row.count.limit", 100)
    periods = [1, 2, 3, 4, None]
    rows = [
        {
            **make_dunk_row(game_id, eventnum, None, None),
            "period": periods[eventnum // 4],
        }
        for game_id in range(200)
        for eventnum in range(20)
    ]
    archive = PlayArchive(spark, str(tmp_path))
    archive.create(spark.createDataFrame(rows + rows[:50], to_ddl(PLAY_COLUMNS)))
    late_period_df = archive.plays().where(is_late_period())
    assert len(late_period_df.collect()) == 800 and archive.plays().count() == 4_000
    scan = late_period_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 800 + 4 * 100


def test_game_size_is_estimated_from_late_periods(spark, tmp_path, monkeypatch, capsys):
    job = StreamingLeaderboard(spark, str(tmp_path))
    source_dfs = []
    monkeypatch.setattr(
        job.scores, "rescore", lambda *args: source_dfs.append(args[-1])
    )
    rows = [
        {**make_dunk_row(1, n, "2", 7), "period": period}
        for n, period in enumerate([1, 4, 5, None])
    ]
    job.create(spark.createDataFrame(rows, to_ddl(PLAY_COLUMNS)).coalesce(1))
    source_dfs[0].explain("formatted")
    assert "GreaterThanOrEqual(period,4)" in capsys.readouterr().out
    assert source_dfs[0].count() == 2 * 4


def test_yearly_loads_scan_edge_case_plays_twice_in_total(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "lastfive.workspace.new_folder", lambda _, name: str(tmp_path / name)
    )
    null_fields = {"pctimestring": None, "homedescription": None}
    initial_plays = [
        make_dunk_row(1, 1, "2", 7),
        make_dunk_row(1, 1, "2", 7),
        make_dunk_row(1, 3, None, 8),
        make_dunk_row(1, 4, None, None),
    ]
    loads = {
        datetime(2021, 12, 31, 23, 59, 59, 999_999): [
            *initial_plays,
            make_dunk_row(1, 5, None, 9) | null_fields,
        ],
        datetime(2022, 1, 1): [make_dunk_row(1, 2, "20", 9) | null_fields],
        datetime(2024, 6, 1): [make_dunk_row(2, 1, "2", 9) | {"period": None}],
    }
    rows = [
        {**play, "received_at": received_at}
        for received_at, plays in loads.items()
        for play in plays
    ]
    scorer = IncrementalScorer(spark, str(tmp_path / "scores"))
    source_counter = RowReadCounter(spark)
    plays_df = source_counter.watch(
        spark.createDataFrame(rows, to_ddl(TABLES["plays"])).coalesce(1)
    )
    scorer.load_by_year(plays_df)
    assert source_counter.rows == 2 * len(rows)
    assert scorer.late_plays.read().count() == 5 and not (tmp_path / "years").exists()

    scorer.load_by_year(plays_df)
    assert source_counter.rows == 3 * len(rows)
    assert collect_sorted_rows(
        scorer.scores.history()["batch", "player_id", "weight_milli"]
    ) == [
        (2021, 7, 44),
        (2021, 8, 22),
        (2022, 7, 44),
        (2024, 7, 44),
    ]
