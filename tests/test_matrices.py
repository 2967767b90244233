"""Tests for sparse feature matrices and the classifiers trained on the app ID matrix."""

import numpy as np
import pytest

from sessionlens.cli import main
from sessionlens.sources.tables import read_output
from tests import made_up

# Two segments with ten apps each, distinguishable only by a keyword in the app name.
KEYWORD_APP_SESSIONS = [
    {"bundle": f"com.{word}.{word[0]}{i}", "segment": segment}
    for segment, word in {1: "chess", 2: "racing"}.items()
    for i in range(10)
    for _ in range(1 + i % 3)
]


def test_unseen_app_is_scored_from_its_name_tokens(spark, tmp_path):
    apps = [
        "com.chess.c2",
        "org.chess.new",
        "net.CHESS.x",
        "org.racing.new",
        "unlabelled",
        None,
    ]
    data_dir = made_up.write_tables(
        tmp_path / "in",
        train_sessions=made_up.sessions(
            *KEYWORD_APP_SESSIONS, {"bundle": "unlabelled", "segment": None}
        ),
        holdout_sessions=made_up.sessions(
            *({"bundle": app, "segment": 9} for app in apps)
        ),
    )
    main(["train-app-names", "--input", data_dir, "--output", str(tmp_path)])
    rows = sorted(read_output(spark, str(tmp_path), "app_name_scores").collect())
    assert [row[1:4] for row in rows] == [
        (9, True, 2),
        *[(9, False, 1)] * 3,
        *[(9, False, 0)] * 2,
    ]
    _, chess_row, same_vector_row, racing_row, *_ = rows
    assert chess_row[4:] == same_vector_row[4:]
    assert chess_row.segment_1_proba > 0.7 > 0.3 > racing_row.segment_1_proba
    assert all(0 <= row.segment_5_proba < 0.01 for row in rows)
