import os
import uuid

from seasonbook.__main__ import main


def test_reports_validate_and_profile_commands(spark, data_root, scratch, capsys):
    tables = os.path.join(data_root, "sf0.01")
    out = os.path.join(scratch, f"cli-{uuid.uuid4().hex[:8]}")
    assert main(["reports", "--tables", tables, "--output", out, "--no-sizing"], spark) == 0
    assert sorted(os.listdir(out)) == ["AverageSalaries", "HallOfFameAllStarPitchers", "Pitching", "Rankings"]
    assert main(["validate", "--tables", tables, "--no-sizing"], spark) == 0
    assert main(["profile", "--tables", tables, "--no-sizing"], spark) == 0
    printed = capsys.readouterr().out
    assert "published" in printed and "pitching_feed" in printed


def test_validate_command_fails_on_repeated_teams(spark, data_root):
    # the odd tables repeat team rows at first and last place
    assert main(["validate", "--tables", os.path.join(data_root, "odd"), "--no-sizing"], spark) == 1


def test_streaming_commands(spark, data_root, scratch, capsys):
    from seasonbook.sources.tables import read_season_table

    base = os.path.join(scratch, f"cli-stream-{uuid.uuid4().hex[:8]}")
    feed = read_season_table(spark, os.path.join(data_root, "sf0.001"), "pitching_feed")
    feed.write.parquet(f"{base}/landing")
    assert main(["ingest-feed", "--landing", f"{base}/landing", "--table", f"{base}/table",
                 "--checkpoint", f"{base}/c1"], spark) == 0
    assert main(["era-by-year", "--landing", f"{base}/landing", "--snapshot", f"{base}/snapshot",
                 "--checkpoint", f"{base}/c2"], spark) == 0
    printed = capsys.readouterr().out
    assert f"{base}/table: {feed.count()} rows" in printed
    assert "avg_ERA" in printed


def test_validate_with_a_contract_file(spark, data_root, tmp_path):
    import json

    from seasonbook.contracts.model import load_contracts

    # a stricter made-up contract: AverageSalaries must also carry a Notes column
    registry = {
        name: {"expected_columns": list(c.columns), "expected_types": dict(c.types), "key_columns": list(c.key)}
        for name, c in load_contracts().items()
    }
    registry["AverageSalaries"]["expected_columns"].append("Notes")
    registry["AverageSalaries"]["expected_types"]["Notes"] = "string"
    path = tmp_path / "contracts.json"
    path.write_text(json.dumps(registry))
    tables = os.path.join(data_root, "sf0.01")
    assert main(["validate", "--tables", tables, "--no-sizing", "--contracts", str(path)], spark) == 1
    assert main(["validate", "--tables", tables, "--no-sizing"], spark) == 0
