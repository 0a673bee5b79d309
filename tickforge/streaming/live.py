"""The streaming candle job kept running, with the dashboard refreshed beside it."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.plans.dashboard import CANDLE_PANEL_COLUMNS, latest_anomaly_rows, newest_candles
from tickforge.streaming.candles import CandleStream

REFRESH_SECONDS = 30.0


class Panels(NamedTuple):
    candles: DataFrame
    anomalies: DataFrame


def show_panels(panels: Panels) -> None:
    """Print both panels."""
    for panel in panels:
        panel.show(panel.count(), truncate=False)


class LiveDashboard:
    """Runs a candle job until stopped and shows its stored tables every so often.

    A refresh reads the tables of the last committed batch, whole, so it never
    waits for the job nor sees half a batch.  Pauses in the input, the number
    of refreshes and a stop with a later start change nothing in the tables.
    """

    def __init__(self, job: CandleStream, show: Callable[[Panels], None] = show_panels, refresh_seconds: float = REFRESH_SECONDS):
        self.job = job
        self.show = show
        self.refresh_seconds = refresh_seconds
        self._stopping = threading.Event()
        self._refreshing: threading.Thread | None = None

    def panels(self) -> Panels:
        """The newest candles, numbered from 1, and the latest anomalies."""
        order = Window.orderBy(F.col("window_start").desc(), "symbol")
        newest = newest_candles(self.job.candle_table()).withColumn("position", F.row_number().over(order))
        return Panels(newest.select("position", *CANDLE_PANEL_COLUMNS), latest_anomaly_rows(self.job.anomaly_table()))

    def _refresh(self) -> None:
        while not self._stopping.wait(self.refresh_seconds):
            self.show(self.panels())

    def start(self, source: str | DataFrame, files_per_batch: int | None = None, every: str = "60 seconds") -> None:
        """Start the job on a folder or stream of raw ticks, or resume it."""
        self._stopping.clear()
        self.query = self.job.start(source, files_per_batch, every)
        self._refreshing = threading.Thread(target=self._refresh, daemon=True)
        self._refreshing.start()

    def stop(self) -> None:
        """Let the running batch end, then stop the job and the refreshes."""
        self._stopping.set()
        while self.query.isActive and self.query.status["isTriggerActive"]:
            time.sleep(0.05)
        self.query.stop()
        self._refreshing.join()
        if self.query.exception() is not None:
            raise self.query.exception()
