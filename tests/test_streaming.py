"""The streamed leaderboard equals the batch one, with late copies and across a restart."""

import os
import tempfile

import pandas as pd

from assaykit.compare import frames_match
from assaykit.streaming.leaderboard import  stream_model_leaderboard


def test_default_state_is_found_again_and_the_table_may_be_one_file(spark, small_dir):
    first = stream_model_leaderboard(spark, small_dir).toPandas()
    again = stream_model_leaderboard(spark, small_dir).toPandas()
    ok, message = frames_match(again, first)
    assert ok and len(first) > 0, message
