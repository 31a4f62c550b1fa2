"""Fitted models by release, and the release of each series that is in force.

A release is one folder of models (``models/release=N``), never changed afterwards.  Which
release a series uses is a table of its own, written anew for every change
(``in_force/step=N``); the last complete one counts.  So all series switch at once, a stop
half-way switches none, and any earlier release can be put back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.plans.store import TableStore

MODELS, POINTER = "models", "in_force"


class ModelRegistry:
    """The models of a store."""

    def __init__(self, store: TableStore):
        self.store = store

    def _step(self) -> int:
        return self.store.last_finished(POINTER, "step")

    def is_empty(self) -> bool:
        return self._step() < 0

    def choices(self) -> DataFrame:
        """(series_id, release, version): what each series uses; versions count its releases from 1."""
        return self.store.read(f"{POINTER}/step={self._step()}")

    def in_force(self) -> DataFrame:
        """The model of every series, with its release and version."""
        return self.store.read(MODELS).join(self.choices(), ["series_id", "release"])

    def publish(self, models: DataFrame) -> int:
        """Save newly fitted models and put them in force; other series keep theirs.  Returns the release."""
        release = self.store.last_finished(MODELS, "release") + 1
        self.store.write(models, f"{MODELS}/release={release}")
        fitted = self.store.read(f"{MODELS}/release={release}").select("series_id", F.lit(release).alias("release"))
        self._point_to(fitted)
        return release

    def put_back(self, release: int, series: DataFrame | None = None) -> None:
        """Use again the models that were the newest as of ``release``, for all series or those of a (series_id) table.

        Series without a model by then keep the one they have.
        """
        then = self._releases().where(F.col("release") <= release)
        if series is not None:
            then = then.join(series.select("series_id"), "series_id", "left_semi")
        self._point_to(then.groupBy("series_id").agg(F.max("release").alias("release")))

    def _releases(self) -> DataFrame:
        """(series_id, release) of every model; a release whose writing was stopped is none."""
        last = self.store.last_finished(MODELS, "release")
        return self.store.read(MODELS).where(F.col("release") <= last).select("series_id", "release")

    def _point_to(self, chosen: DataFrame) -> None:
        step = self._step()
        if step >= 0:
            others = self.choices().select("series_id", "release").join(chosen.select("series_id"), "series_id", "left_anti")
            chosen = chosen.unionByName(others)
        earlier = self._releases().withColumnRenamed("release", "other")
        counted = chosen.join(earlier, "series_id").where("other <= release").groupBy("series_id", "release").agg(F.count(F.lit(1)).cast("int").alias("version"))
        self.store.write(counted, f"{POINTER}/step={step + 1}")
