"""Every module imports without a running Spark session."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]

CODE = """
import importlib, pkgutil, weblogs
for m in pkgutil.walk_packages(weblogs.__path__, "weblogs."):
    importlib.import_module(m.name)
from pyspark import SparkContext
assert SparkContext._active_spark_context is None
"""


def test_modules_import_without_a_session():
    subprocess.run([sys.executable, "-c", CODE], cwd=ROOT, check=True, timeout=120)
