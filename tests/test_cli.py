from __future__ import annotations

import json

import pytest

from loginrisk import Store, cli, publish_view
from loginrisk.sources.stored_warehouse import replace_warehouse


def test_prints_priority_queue(spark, golden_data, capsys):
    cli.main(["priority_queue", golden_data, "--length", "1"])
    stdout = capsys.readouterr().out
    assert "Mumbai, India" in stdout and "Chicago" not in stdout


def test_strict_mode_raises_on_rejected_load(spark, tmp_path):
    (tmp_path / "dim_user.csv").write_text("user_id,username\n1,ann\n1,bob\n")
    with pytest.raises(ValueError, match="primary_key"):
        cli.main(["csv_to_queue_run", str(tmp_path), "--strict"])


def test_sql_command_reads_published_view_by_name(spark, golden, tmp_path, capsys):
    replace_warehouse(Store(spark, tmp_path), golden)
    publish_view(spark, str(tmp_path), "alerts")
    cli.main(["sql", str(tmp_path), "SELECT max(composite_score) AS top FROM alerts"])
    assert "|85 |" in capsys.readouterr().out


def test_reads_settings_file_and_writes_parquet_output(spark, golden_data, tmp_path):
    settings_path = tmp_path / "settings.json"
    output_path = str(tmp_path / "scores")
    settings_path.write_text(
        json.dumps({"points": {"dormant_reactivation": 500}, "dormant_days": 90})
    )
    cli.main(
        [
            "configured_scores",
            golden_data,
            "--settings",
            str(settings_path),
            "--output",
            output_path,
        ]
    )
    assert [
        row.event_id
        for row in spark.read.parquet(output_path)
        .filter("composite_score >= 500")
        .collect()
    ] == [14]
