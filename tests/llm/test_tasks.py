"""Test serialization of the code that operators ship to executors."""

import subprocess
import sys

from pyspark import cloudpickle

from clipkeep.llm import (
    line_dedup,
    neighbours,
    phrase_counts,
    quality,
    repeat_pieces,
    spectrum,
    toxicity_grammar,
    warc,
)


def test_task_code_unpickles_without_clipkeep_installed():
    task_objects = [
        line_dedup.LineIndex,
        neighbours.PrefixForest,
        phrase_counts.CandidateFilter,
        phrase_counts.TokenizedBatch,
        quality.QualityModel,
        repeat_pieces.ByteWindows,
        repeat_pieces.WordWindows,
        spectrum.polynomial_modulo,
        toxicity_grammar.match_patterns,
        warc.WarcSource,
    ]
    script = "import pickle, sys; sys.modules['clipkeep'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(task_objects),
        check=True,
    )
