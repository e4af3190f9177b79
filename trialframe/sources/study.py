"""A study: its domain tables in one folder, read with any Spark source.

Table names are matched without regard to case (``dm``, ``DM``), so a
transfer that upper-cases file names still loads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

from trialframe.operators.supp import supp_merge


class MissingTableError(FileNotFoundError):
    """A required study table is not in the folder."""


class StudyFolder:
    """Domain tables stored as ``<root>/<name><suffix>``, for example ``dm.parquet``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fmt: str = "parquet",
        suffix: str = ".parquet",
        options: dict | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.suffixes = [suffix, suffix.upper()] if suffix else [""]
        self.options = options or {}

    def candidates(self, name: str) -> list[str]:
        stems = list(dict.fromkeys([name, name.lower(), name.upper()]))
        return [f"{self.root}/{s}{x}" for s in stems for x in dict.fromkeys(self.suffixes)]

    def _open(self, name: str) -> tuple[str, DataFrame] | None:
        for path in self.candidates(name):
            try:
                return path, self.spark.read.format(self.fmt).options(**self.options).load(path)
            except AnalysisException as err:
                if err.getCondition() != "PATH_NOT_FOUND":
                    raise
        return None

    def optional(self, name: str) -> DataFrame | None:
        """The table, or ``None`` when no file of that name exists."""
        found = self._open(name)
        return None if found is None else found[1]

    def path(self, name: str) -> str:
        """The path the table is read from; raises :class:`MissingTableError` when absent."""
        found = self._open(name)
        if found is None:
            raise MissingTableError(f"study table {name!r} not found under {self.root}")
        return found[0]

    def table(self, name: str) -> DataFrame:
        """The table; raises :class:`MissingTableError` when it is absent."""
        df = self.optional(name)
        if df is None:
            raise MissingTableError(f"study table {name!r} not found under {self.root}")
        return df

    def tables(self, names: Sequence[str]) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in names}


def load_domains(study: StudyFolder, domains: Sequence[str]) -> dict[str, DataFrame]:
    """Each domain's table with its qualifiers merged, keyed by upper-case code.

    The parent table ``lower(D)`` is required; the qualifier table
    ``supp + lower(D)`` is optional, and an absent or empty one leaves the
    parent unchanged.  Only qualifier rows with ``RDOMAIN = upper(D)`` count.
    """
    out = {}
    for d in domains:
        code = d.upper()
        parent = study.table(d.lower())
        supp = study.optional("supp" + d.lower())
        out[code] = supp_merge(parent, supp, code)
    return out
