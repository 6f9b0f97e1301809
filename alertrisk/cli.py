"""Command-line interface with one subcommand per job, whose options mirror the job's keyword arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass, replace

from alertrisk.plans.cascade import (
    run_cascade_backtest,
    run_cascade_scoring,
    run_review_list,
)
from alertrisk.plans.clustering import run_cluster_scoring, run_setting_search
from alertrisk.plans.drilldown import run_drilldown
from alertrisk.plans.experiments import run_grid, run_kfold_ensemble
from alertrisk.plans.explanations import (
    run_alert_reasons,
    run_feature_importance,
    run_out_of_bag,
)
from alertrisk.plans.feature_table import run_feature_table, run_strict_feature_table
from alertrisk.plans.model_search import run_model_search
from alertrisk.plans.new_alerts import fit_two_stage_scorer, score_new_alerts
from alertrisk.plans.precedents import run_precedents
from alertrisk.plans.refresh import refresh_features, store_features_as_of
from alertrisk.plans.rules import run_risk_rules
from alertrisk.plans.streams import (
    stream_alerts,
    stream_baselines,
    stream_scores,
    stream_totals,
)
from alertrisk.plans.training import (
    run_holdout_training,
    run_prune_and_refit,
    score_waiting_alerts,
    train_scorer,
)
from alertrisk.plans.window_search import run_window_search
from alertrisk.session import build_session
from alertrisk.sources.deliveries import load_deliveries
from alertrisk.sources.extracts import load_extracts

JOBS: dict[str, Callable] = {
    "load": load_extracts,
    "load-deliveries": load_deliveries,
    "drilldown": run_drilldown,
    "precedents": run_precedents,
    "features": run_feature_table,
    "strict-features": run_strict_feature_table,
    "features-as-of": store_features_as_of,
    "refresh": refresh_features,
    "cluster": run_cluster_scoring,
    "cluster-search": run_setting_search,
    "cascade": run_cascade_scoring,
    "backtest": run_cascade_backtest,
    "review-list": run_review_list,
    "fit-two-stage": fit_two_stage_scorer,
    "score-new": score_new_alerts,
    "window-search": run_window_search,
    "model-search": run_model_search,
    "holdout": run_holdout_training,
    "prune": run_prune_and_refit,
    "train": train_scorer,
    "score": score_waiting_alerts,
    "out-of-bag": run_out_of_bag,
    "importance": run_feature_importance,
    "reasons": run_alert_reasons,
    "rules": run_risk_rules,
    "grid": run_grid,
    "kfold": run_kfold_ensemble,
    "stream-totals": stream_totals,
    "stream-baselines": stream_baselines,
    "stream-alerts": stream_alerts,
    "stream-scores": stream_scores,
}


def _get_job_defaults(job: Callable) -> dict[str, object]:
    """Map each parameter after the session and the two directories to its default, or to its type if required."""
    parameters = list(inspect.signature(job, eval_str=True).parameters.values())[3:]
    return {
        param.name: param.annotation if param.default is param.empty else param.default
        for param in parameters
    }


def _add_options(
    parser: argparse.ArgumentParser, defaults: Mapping[str, object], prefix: str = ""
) -> None:
    """Add one option per setting, using dotted names for dataclass fields."""
    for name, default in defaults.items():
        flag = f"--{prefix}{name}".replace("_", "-")
        common_kwargs = {
            "dest": prefix + name,
            "default": default,
            "help": "default: %(default)s",
        }
        if is_dataclass(default):
            _add_options(parser, vars(default), f"{prefix}{name}.")
        elif isinstance(default, type):
            parser.add_argument(flag, type=default, required=True)
        elif isinstance(default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, **common_kwargs
            )
        elif isinstance(default, tuple):
            parser.add_argument(
                flag, type=type(default[0]), nargs="+", metavar="VALUE", **common_kwargs
            )
        else:
            parser.add_argument(
                flag, type=type(default), metavar="VALUE", **common_kwargs
            )


def _settings(
    args: Mapping[str, object], defaults: Mapping[str, object], prefix: str = ""
) -> dict[str, object]:
    settings = {}
    for name, default in defaults.items():
        if is_dataclass(default):
            settings[name] = replace(
                default, **_settings(args, vars(default), f"{prefix}{name}.")
            )
        else:
            settings[name] = (
                tuple(args[prefix + name])
                if isinstance(default, tuple)
                else args[prefix + name]
            )
    return settings


def parse_job_args(
    argv: Sequence[str] | None = None,
) -> tuple[Callable, dict[str, object]]:
    """Parse the command line and return the selected job and its keyword arguments."""
    parser = argparse.ArgumentParser(
        prog="alertrisk", description="Rank suspicious-activity alerts with Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "input_dir", help="folder of extracts, or of arriving files for a stream"
        )
        subparser.add_argument("output_dir", help="folder for results")
        _add_options(subparser, _get_job_defaults(job))
    args = vars(parser.parse_args(argv))
    job = JOBS[args["job"]]
    return job, {
        "input_dir": args["input_dir"],
        "output_dir": args["output_dir"],
        **_settings(args, _get_job_defaults(job)),
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job with INFO logging enabled."""
    job, job_kwargs = parse_job_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("alertrisk").setLevel(logging.INFO)
    job(build_session(f"alertrisk {job.__name__}"), **job_kwargs)
