"""What travels with the tasks must load on executors that do not have the package."""

from __future__ import annotations

import subprocess
import sys

from pyspark import cloudpickle

from panelcast.llm import (
    edit_scan,
    glob_automaton,
    near_duplicates,
    parcels,
    suffix_trees,
)


def test_task_helpers_load_without_the_package(tmp_path):
    helpers = [
        near_duplicates.SimilaritySettings(),
        suffix_trees.SubtreePartitioner,
        parcels.PackedShuffle,
        edit_scan.SortedWordLists,
    ]
    shipped = cloudpickle.dumps([*helpers, glob_automaton.GlobAutomaton])
    load = "import pickle, sys; sys.modules['panelcast'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", load],
        input=shipped,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )
