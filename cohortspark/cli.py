"""Build cohorts, models and quality scores from hospital records with Spark.

Each job, stream and table operator is a subcommand whose options are generated from its function signature.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession

from cohortspark.plans import (
    chain,
    code_mortality,
    cohorts,
    experiments,
    extract,
    ingest,
    models,
    omop_export,
    omop_increment,
    periods,
    similar_visits,
    studies,
    validation,
)
from cohortspark.plans.steps import OPERATORS, Step
from cohortspark.session import build_session
from cohortspark.streaming import cohort, hospital, records
from cohortspark.streaming.job import StreamJob
from cohortspark.workspace import clearing_intermediates

JOBS = {
    "ingest_file": ingest.ingest_file,
    "ingest_hospital": ingest.ingest_hospital,
    "ingest_crosswalk": ingest.ingest_crosswalk,
    "ingest_deliveries": ingest.ingest_deliveries,
    "apply_deliveries": ingest.apply_deliveries,
    "cluster_table": ingest.cluster_table,
    "store_by_period": periods.store_by_period,
    "reload_periods": periods.reload_periods,
    "cohort_extract": extract.extract_cohort,
    "disease_cohort": cohorts.build_disease_cohort,
    "refresh_cohort": cohorts.refresh_disease_cohort,
    "study_cohort": cohorts.build_study_cohort,
    "visit_features": cohorts.build_visit_features,
    "compare_diseases": cohorts.compare_diseases,
    "feasibility": cohorts.report_feasibility,
    "feature_matrix": experiments.build_feature_matrix,
    "matrix_experiment": experiments.run_matrix_experiment,
    "mortality_experiment": experiments.run_mortality_experiment,
    "compare_feature_groups": experiments.compare_feature_groups,
    "external_validation": validation.validate_externally,
    "code_mortality": code_mortality.run_code_mortality,
    "similar_visits": similar_visits.run_similar_visits,
    "study": studies.run_study,
    "train_model": models.train_and_store,
    "apply_model": models.apply_stored_model,
    "quantile_weights": models.report_quantile_weights,
    "boosted_rules": models.report_boosted_rules,
    "risk_groups": models.report_risk_groups,
    "omop_export": omop_export.export_omop,
    "omop_hospital": omop_export.export_hospital,
    "omop_increment": omop_increment.export_increment,
    "chain": chain.run_chain_file,
}
STREAMS = {
    "stream_vitals": hospital.VitalsJob,
    "stream_medication_counts": hospital.MedicationCountsJob,
    "stream_cohort": hospital.CohortEnrolmentJob,
    "stream_disease_cohort": cohort.DiseaseCohortJob,
    "stream_nearest_bmi": hospital.NearestBmiJob,
    "stream_persons": hospital.OmopPersonsJob,
    "stream_rule_score": records.RuleMonitorJob,
    "stream_model_scores": records.RecordScoringJob,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cohortspark").setLevel(logging.INFO)
    spark = build_session(f"cohortspark {options.pop('command')}")
    with clearing_intermediates():
        options.pop("run")(spark, **options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("cohortspark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, func: Callable, n_skipped_params: int, handler: Callable
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(func)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for parameter in list(inspect.signature(func).parameters.values())[
            n_skipped_params:
        ]:
            if not callable(parameter.default) or parameter.default is parameter.empty:
                _add_option(subparser, parameter)
        return subparser

    for name, job in JOBS.items():
        add_command(name, job, 1, job)
    for name, stream in STREAMS.items():
        subparser = add_command(name, stream, 1, partial(_run_stream, stream))
        subparser.add_argument(
            "--input-path",
            required=True,
            help="the folder in which Parquet files arrive",
        )
        subparser.add_argument(
            "--interval",
            help="keep running and look for files this often, as in '1 minute'",
        )
    for name, operator in OPERATORS.items():
        subparser = add_command(
            name, operator.function, operator.n_inputs, partial(_run_step, name)
        )
        input_names = tuple(
            map(str.upper, inspect.signature(operator.function).parameters)
        )[: operator.n_inputs]
        subparser.add_argument(
            "--inputs", required=True, nargs=operator.n_inputs, metavar=input_names
        )
        subparser.add_argument(
            "--outputs", required=True, nargs=operator.n_outputs, metavar="PATH"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        **kwargs,
        **_get_argparse_kwargs(parameter.annotation),
    )


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Map a type annotation to ``add_argument`` keyword arguments.

    Booleans become flags, lists take multiple values, numbers and mappings are parsed as JSON, and the rest are strings.
    """
    member_types = (
        get_args(annotation) if isinstance(annotation, UnionType) else [annotation]
    )
    args_by_origin = {
        get_origin(member) or member: get_args(member) for member in member_types
    }
    if bool in args_by_origin:
        return {"action": argparse.BooleanOptionalAction}
    if element_types := args_by_origin.get(Sequence) or args_by_origin.get(Iterable):
        return {"nargs": "*", **_get_argparse_kwargs(element_types[0])}
    return {
        "type": json.loads if args_by_origin.keys() & {int, float, Mapping} else str
    }


def _run_stream(
    stream: type[StreamJob],
    spark: SparkSession,
    input_path: str,
    interval: str | None,
    **params,
) -> None:
    stream(spark, **params).start(input_path, interval).awaitTermination()


def _run_step(
    operator: str, spark: SparkSession, inputs: list[str], outputs: list[str], **params
) -> None:
    Step(operator, inputs, outputs, params).run(spark)
