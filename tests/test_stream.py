"""Ingest stream: files judged whole, outputs exact across stops and restarts."""

import os
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tradeflows.operators import clean as C
from tradeflows.operators.enrich import enrich_flows
from tradeflows.plans.release import Release
from tradeflows.streaming import FlowIngest, table_records
from fixtures import write_release

NOTICE_SCHEMA = pa.schema([("path", pa.string()), ("size_bytes", pa.int64()),
                           ("modified_at", pa.timestamp("us", tz="UTC")), ("header", pa.string())])


def _land(folder, rows, first):
    os.makedirs(folder, exist_ok=True)
    for n, r in enumerate(rows, start=first):
        name = os.path.join(folder, f"notice-{n:04d}.parquet")
        pq.write_table(pa.table({k: [r[k]] for k in NOTICE_SCHEMA.names}, schema=NOTICE_SCHEMA), name)
        ts = (datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(minutes=n)).timestamp()
        os.utime(name, (ts, ts))


class StopsOnce(FlowIngest):
    """Fails right after writing its second micro-batch, the first time only."""
    failed = False

    def process_batch(self, notices, batch_id):
        super().process_batch(notices, batch_id)
        if batch_id == 1 and not StopsOnce.failed:
            StopsOnce.failed = True
            raise RuntimeError("stopped after writing, before the batch was committed")


@pytest.fixture(scope="module")
def release(spark):
    return Release.from_folder(spark, write_release())


def test_stream_matches_batch_across_restarts(spark, release, scratch):
    listing = sorted(release.listing.collect(), key=lambda r: r["path"])
    kwargs = dict(
        spark=spark, notices_dir=os.path.join(scratch, "notices"), input_dir=release.input_dir,
        output_dir=os.path.join(scratch, "out"), checkpoint_dir=os.path.join(scratch, "ckpt"),
        records_for=table_records(release.records), countries=release.countries(),
        products=release.products(), max_files_per_trigger=1,
    )
    _land(kwargs["notices_dir"], listing[:4], 0)
    with pytest.raises(Exception):
        StopsOnce(**kwargs).run_available()
    StopsOnce(**kwargs).run_available()
    _land(kwargs["notices_dir"], listing[4:], 4)
    ingest = FlowIngest(**kwargs)
    ingest.run_available()

    def key(r):
        return tuple("" if v is None else str(v) for v in r)
    assert sorted(map(key, ingest.clean_flows().collect())) == sorted(map(key, release.clean().collect()))
    batch_enriched = enrich_flows(release.clean(), release.countries(), release.products())
    assert sorted(map(key, ingest.enriched_flows().collect())) == sorted(map(key, batch_enriched.collect()))
    assert [tuple(r) for r in ingest.rejected_files().collect()] == [
        tuple(r) for r in C.skip_bad_files(release.status()).collect()]
    assert sorted(tuple(r) for r in ingest.yearly_totals().collect()) == [(2020, 66.0), (2021, 47.0)]
    # Nothing new: a restart takes no file twice.
    FlowIngest(**kwargs).run_available()
    assert ingest.clean_flows().count() == 7


def test_stream_over_a_landing_folder_of_csv_files(spark, scratch):
    from fixtures import EDGE_FILES
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    release = Release.from_folder(spark, write_release())
    kwargs = dict(output_dir=os.path.join(scratch, "out"), checkpoint_dir=os.path.join(scratch, "ckpt"),
                  countries=release.countries(), products=release.products(), max_files_per_trigger=2)
    names = sorted(k for k in EDGE_FILES if k.startswith("BACI_HS02_Y"))
    for wave in (names[:1], names[1:]):
        for n in wave:
            with open(os.path.join(landing, n), "w") as f:
                f.write(EDGE_FILES[n])
        FlowIngest.watching_folder(spark, landing, **kwargs).run_available()
    ingest = FlowIngest.watching_folder(spark, landing, **kwargs)

    def key(r):
        return tuple("" if v is None else str(v) for v in r)
    assert sorted(map(key, ingest.clean_flows().collect())) == sorted(map(key, release.clean().collect()))
    assert [r["file_name"] for r in ingest.rejected_files().collect()] == ["BACI_HS02_Y2022_V1.csv"]
    assert sorted(tuple(r) for r in ingest.yearly_totals().collect()) == [(2020, 66.0), (2021, 47.0)]
