"""Table functions answer bound queries as the jobs behind them do."""

import os

import pytest

from matchday.plans import boards


def test_fixture_board_shows_ratings_and_local_time(spark, data_dir):
    rows = boards.fixture_board(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert rows and any(row["home_rating"] for row in rows)
    assert all(row["local_kick_off"][11:] == f"{(row['kick_off'].hour + 8) % 24:02}:{row['kick_off'].minute:02}" for row in rows)
