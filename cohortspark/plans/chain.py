"""Run a configured pipeline of steps, with support for resuming interrupted runs."""

import hashlib
import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import SparkSession

from cohortspark.functions.names import Names, as_list
from cohortspark.plans.steps import FINGERPRINT_FILE, Step
from cohortspark.sources.filesystem import Location
from cohortspark.sources.publish import resolve_current_version

logger = logging.getLogger(__name__)

_STEP_KEYS = {"operator", "inputs", "outputs", "params"}


def run_chain_file(
    spark: SparkSession,
    settings_path: str,
    resume: bool = True,
    stop_after: int | None = None,
) -> list[Step]:
    """Run the chain of operators defined in a JSON settings file, skipping completed steps."""
    return run_chain(
        spark,
        json.loads(Location(spark, settings_path).read_text()),
        resume,
        stop_after,
    )


def run_chain(
    spark: SparkSession,
    settings: Mapping[str, Any],
    resume: bool = True,
    stop_after: int | None = None,
) -> list[Step]:
    """Validate all steps, run the pending ones, and return the steps that ran.

    ``settings`` contains ``folder``, the base directory for relative paths, and ``steps``, each with an
    ``operator``, ``inputs``, ``outputs`` and optional ``params``. A step is rerun when its settings or those
    of an earlier step change. Changes to source data are not detected; pass ``resume=False`` to force a rerun.
    """
    steps = [
        _parse_step(step_config, settings["folder"])
        for step_config in settings["steps"]
    ]
    fingerprints = [
        _compute_fingerprint(steps[:count]) for count in range(1, len(steps) + 1)
    ]
    n_completed = _count_completed_steps(spark, steps, fingerprints) if resume else 0
    pending_indices = range(len(steps))[n_completed:stop_after]
    for index in pending_indices:
        logger.info("Step %d of %d: %s", index + 1, len(steps), steps[index].operator)
        steps[index].run(spark, fingerprints[index])
    return [steps[index] for index in pending_indices]


def _parse_step(step_config: Mapping[str, Any], base_dir: str) -> Step:
    if not _STEP_KEYS - {"params"} <= set(step_config) <= _STEP_KEYS:
        raise ValueError(
            f"A step has the keys {sorted(_STEP_KEYS)}, of which params is optional; got {step_config}"
        )

    def resolve_paths(paths: Names) -> list[str]:
        return [
            path if path.startswith("/") or ":/" in path else f"{base_dir}/{path}"
            for path in as_list(paths)
        ]

    return Step(
        step_config["operator"],
        resolve_paths(step_config["inputs"]),
        resolve_paths(step_config["outputs"]),
        step_config.get("params", {}),
    )


def _compute_fingerprint(steps: Sequence[Step]) -> str:
    """Hash the settings of the last step together with those of all preceding steps."""
    return hashlib.sha256(
        json.dumps([asdict(step) for step in steps], sort_keys=True).encode()
    ).hexdigest()


def _count_completed_steps(
    spark: SparkSession, steps: Sequence[Step], fingerprints: Sequence[str]
) -> int:
    """Return the length of the longest prefix of ``steps`` whose expected output fingerprints match the stored ones.

    Comparing all outputs together also handles steps that overwrite each other's tables in place.
    """
    fingerprint_files = {
        path: resolve_current_version(spark, path) / FINGERPRINT_FILE
        for step in steps
        for path in step.outputs
    }
    stored = {
        path: file.read_text()
        for path, file in fingerprint_files.items()
        if file.exists()
    }
    n_completed, expected = 0, {}
    for count, (step, fingerprint) in enumerate(zip(steps, fingerprints), start=1):
        expected.update(dict.fromkeys(step.outputs, fingerprint))
        if expected.items() <= stored.items():
            n_completed = count
    return n_completed
