"""Fail-fast variant of the scheduled run, which stops instead of continuing with partial data."""

import logging

from pyspark.sql import DataFrame

from riverledger.execution import run_concurrently
from riverledger.jobs.river_copy import BY_RIVER
from riverledger.jobs.weekly import WeeklyRun

log = logging.getLogger(__name__)

CHECKS = (
    "replica",
    "state",
    "due",
    "runoff_present",
    "runoff_files",
    "regions",
    "append",
    "stores",
)


class _CheckFailedError(Exception):
    """Raised to abort the remaining steps of a run when a check fails."""


class StrictRun(WeeklyRun):
    """A `WeeklyRun` that stops at a failed check, before anything further is routed, appended or published.

    The first six checks all run before routing, so a single report shows everything that needs fixing.
    They validate the run's initial state, so they are skipped when an interrupted run is resumed.
    """

    def run_checked(self) -> DataFrame:
        """Run to completion or until a check fails, then write and return a report with one row per check."""
        try:
            self.run()
        except _CheckFailedError as error:
            log.error(
                "the run has stopped at: %s; see %s", error, self.work.check_report.path
            )
            # Only mark strict runs as failed: a resumed lenient run may have stored months it has yet to classify.
            if self.record["kind"] == type(self).__name__:
                self._update(ended_in="failure")
        violations = self.record["violations"]
        values_sql = ", ".join(
            f"({order}, '{name}', bigint({violations.get(name, 'null')}))"
            for order, name in enumerate(CHECKS, 1)
        )
        self.work.check_report.overwrite(
            self.spark.sql(
                f"VALUES {values_sql} AS checks(check_order, check_name, violations)"
            )
            .selectExpr(
                "*",
                "CASE WHEN violations = 0 THEN 'passed' WHEN violations > 0 THEN 'failed' END AS verdict",
            )
            .fillna("not_run", "verdict")
            .coalesce(1)
        )
        return self.work.check_report.read()

    def _judge(self, **violations: int) -> None:
        self.record["violations"] = self.record.get("violations", {}) | violations
        if failed_checks := [name for name, count in violations.items() if count]:
            raise _CheckFailedError(", ".join(failed_checks))
        self._update()

    def _reported(self, report_name: str, weight_sql: str = "1") -> int:
        return (
            self.work.findings(report_name)
            .selectExpr(f"coalesce(sum({weight_sql}), 0)")
            .first()[0]
        )

    def _replica_violations(self) -> int:
        """Count replica differences, ignoring an unwritten by-river copy, which only repeats the monthly findings."""
        condition = (
            self.public.monthly_by_river().exists() or f"store_name != '{BY_RIVER}'"
        )
        return self._reported(
            "replica_differences", f"if({condition}, only_local + only_published, 0)"
        )

    def _route_pending(self) -> None:
        if "violations" not in self.record:
            check_fns = {
                "replica": self._replica_violations,
                "state": lambda: self._reported("regions_without_snapshot"),
                "due": lambda: self._reported("nothing_to_request"),
                "runoff_present": lambda: int(self.admitted.isEmpty()),
                "runoff_files": lambda: self._reported(
                    "runoff_files_set_aside", "int(verdict = 'refused')"
                ),
                "regions": self.routing.skipped.count,
            }
            self._judge(
                **dict(
                    zip(
                        check_fns,
                        run_concurrently(self.spark, *check_fns.values()),
                        strict=True,
                    )
                )
            )
        super()._route_pending()

    def _append_discharge(self) -> None:
        super()._append_discharge()
        self._judge(append=self._reported("routed_files_set_aside"))
        self._judge(
            stores=self._reported("uneven_steps")
            + self._reported("rivers_with_missing_values", "missing_values")
        )
