"""The command-line runner lists every job of ``skyledger.jobs``."""

from skyledger.__main__ import job_names


def test_cli_lists_jobs():
    names = job_names()
    for expected in ["daily_summary", "fact_load", "hourly_weather_ingest", "payload_parse",
                     "warehouse_refresh", "wind_direction_mix"]:
        assert expected in names
    assert "open_warehouse" not in names and "next_load_day" not in names
