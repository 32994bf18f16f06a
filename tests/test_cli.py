import pyarrow.parquet as pq
import pytest

from shoptally import cli
from shoptally.catalog import all_jobs


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_writes_sorted_output(export, tmp_path):
    export_dir = export(product=[{}, {}], stock_movement=[{"movement_type": "OUT"}])
    output_dir = str(tmp_path / "output")
    options = ["--as-of", "2027-01-01", "--order-by", "product_id", "--descending"]
    assert cli.main(["stock_cover", export_dir, *options, "--output", output_dir]) == 0
    actual = pq.read_table(
        output_dir, columns=["product_id", "inventory_health"]
    ).to_pydict()
    assert actual == {"product_id": [2, 1], "inventory_health": ["NO_DEMAND"] * 2}


def test_streaming_job_accepts_files_per_batch_and_prints_result(export, capsys):
    export_dir = export(outbox_event=[{}])
    assert cli.main(["stream_outbox_drain", export_dir, "--files-per-batch", "1"]) == 0
    assert "DELIVERED" in capsys.readouterr().out


def test_failed_suite_exits_nonzero_and_prints_error_code(export, capsys):
    export_dir = export(outbox_event=[{"retry_count": -1}])
    assert cli.main(["integration_test_suite", export_dir, "--strict"]) == 1
    assert capsys.readouterr().err.startswith("55003")
