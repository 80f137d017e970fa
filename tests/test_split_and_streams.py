"""The seeded split and the streaming jobs, checked by their exact properties."""

from __future__ import annotations

import math
import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest

from cinerank.operators import indexing
from cinerank.plans import batch
from cinerank.plans.workload import Workload
from cinerank.sources.tables import RATING_ROWS_SCHEMA
from cinerank.streaming import feed


def test_split_has_exact_test_size_and_covers_every_line(spark, tiny):
    ratings = Workload(spark, tiny).ratings
    split = indexing.train_test_split(ratings, 0.2, 42).toPandas()
    n = ratings.count()
    assert len(split) == n
    assert split["line_no"].is_unique
    assert (split["split"] == "test").sum() == math.ceil(0.2 * n)


def test_split_is_fixed_by_the_seed_not_the_partitioning(spark, tiny):
    ratings = Workload(spark, tiny).ratings
    a = indexing.train_test_split(ratings.repartition(3), 0.2, 42).toPandas().sort_values("line_no")
    b = indexing.train_test_split(ratings.repartition(11), 0.2, 42).toPandas().sort_values("line_no")
    c = indexing.train_test_split(ratings, 0.2, 7).toPandas().sort_values("line_no")
    assert list(a["split"]) == list(b["split"])
    assert list(a["split"]) != list(c["split"])


def test_split_on_odd_rows(spark, odd):
    got = batch.train_test_split(spark, odd).toPandas()
    n = batch.load_ratings(spark, odd).count()
    assert len(got) == n and (got["split"] == "test").sum() == math.ceil(0.2 * n)


def _feed_dir(base: str, parts: int, repeat_head: int = 0) -> tuple[str, list]:
    """Splits the rating lines of ``base`` into ``parts`` files; the last file also redelivers lines."""
    rows = pq.read_table(os.path.join(base, "rating_rows.parquet")).to_pandas()
    chunks = [rows.iloc[i::parts] for i in range(parts)]
    if repeat_head:
        chunks[-1] = pd.concat([chunks[-1], rows.head(repeat_head)])
    return tempfile.mkdtemp(prefix="run-", dir="/tmp"), chunks


def _write(folder: str, i: int, chunk: pd.DataFrame) -> None:
    chunk.to_parquet(os.path.join(folder, f"part-{i}.parquet"), index=False)


def _expected_ratings(spark, base):
    return batch.load_ratings(spark, base).select("line_no", "user_id", "movie_id", "rating").toPandas()


@pytest.mark.parametrize("table_set", ["tiny", "odd"])
def test_ingest_resumes_and_drops_redelivered_lines(spark, tiny, odd, table_set):
    base = tiny if table_set == "tiny" else odd
    folder, chunks = _feed_dir(base, 2, repeat_head=25)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # First run sees only the first file, the second run (same checkpoint) the rest.
    _write(folder, 0, chunks[0])
    feed.ingest_ratings(feed.rating_feed(spark, folder), f"{work}/out", f"{work}/ck")
    _write(folder, 1, chunks[1])
    feed.ingest_ratings(feed.rating_feed(spark, folder), f"{work}/out", f"{work}/ck")
    got = feed.read_ingested(spark, f"{work}/out").select("line_no", "user_id", "movie_id", "rating").toPandas()
    want = _expected_ratings(spark, base)
    assert got["line_no"].is_unique
    key = ["line_no"]
    assert got.sort_values(key).reset_index(drop=True).equals(want.sort_values(key).reset_index(drop=True))
    rejected = feed.read_ingested(spark, f"{work}/out", "quarantine").toPandas()
    expected_rejects = batch.rejected_rows(spark, base).where("source = 'ratings'").count()
    assert len(rejected) == expected_rejects


def test_streaming_statistics_equal_batch_statistics(spark, tiny):
    folder, chunks = _feed_dir(tiny, 3, repeat_head=10)
    for i, chunk in enumerate(chunks):
        _write(folder, i, chunk)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed.stream_movie_stats(feed.rating_feed(spark, folder, files_per_batch=1), f"{work}/m", f"{work}/mck")
    feed.stream_user_stats(feed.rating_feed(spark, folder, files_per_batch=1), f"{work}/u", f"{work}/uck")
    movies = feed.current_statistics(spark, f"{work}/m", "movie_id").toPandas().set_index("movie_id").sort_index()
    users = feed.current_statistics(spark, f"{work}/u", "user_id").toPandas().set_index("user_id").sort_index()
    want_m = batch.movie_stats(spark, tiny).toPandas().set_index("movie_id").sort_index()
    want_u = batch.user_stats(spark, tiny).toPandas().set_index("user_id").sort_index()
    assert list(movies.index) == list(want_m.index)
    assert list(users.index) == list(want_u.index)
    assert (movies["num_ratings"].to_numpy() == want_m["num_ratings"].to_numpy()).all()
    assert movies["avg_rating"].to_numpy() == pytest.approx(want_m["avg_rating"].to_numpy(), rel=1e-9)
    assert (users["num_ratings"].to_numpy() == want_u["num_ratings"].to_numpy()).all()
    for c in ("mean_rating", "rating_var"):
        assert users[c].astype(float).to_numpy() == pytest.approx(want_u[c].astype(float).to_numpy(), rel=1e-9, abs=1e-12)


def test_feed_schema_is_the_rating_rows_layout(spark, tiny):
    assert feed.rating_feed(spark, f"{tiny}/rating_rows.parque[t]").schema == RATING_ROWS_SCHEMA
