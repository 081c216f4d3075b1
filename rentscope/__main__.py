"""Command line: run one job over a folder of raw tables.

    python -m rentscope <job> --data <raw folder> [--out <folder>] [--show N]
    spark-submit --py-files rentscope.zip rentscope/__main__.py <job> --data <raw folder> ...
    python -m rentscope list

The job's rows are written as Parquet to ``--out`` or printed (``--show``). ``test-marts`` exits
with status 1 when an error-severity data test fails, after its report is written.
"""

from __future__ import annotations

import argparse
import sys

from rentscope.plans import analytics, audits, ingest, loads, marts, modelling, quality, staging
from rentscope.session import get_session

JOBS = {
    "ingest-workbooks": ingest.ingest_bond_workbooks,
    "ingest-suburbs": ingest.ingest_suburb_pages,
    "ingest-occupations": ingest.ingest_occupation_pages,
    "ingest-all": ingest.ingest_all_sources,
    "api-snapshots": ingest.api_snapshots,
    "quarantine-pages": ingest.quarantine_bad_pages,
    "quarantine-cells": ingest.quarantine_bad_cells,
    "pull-completeness": ingest.api_pull_completeness,
    "workbook-inventory": ingest.workbook_inventory,
    "files-to-load": loads.files_to_load_job,
    "stale-ledger": loads.stale_ledger_entries_job,
    "create-raw-tables": loads.create_raw_tables,
    "profile": loads.raw_dataset_profile,
    "stage-rents": staging.stage_rents_job,
    "stage-occupations": staging.stage_occupations_job,
    "build-marts": quality.build_all_marts,
    "build-housing-fact": marts.build_housing_fact,
    "test-marts": quality.run_mart_tests,
    "rent-vs-market": analytics.rent_vs_market,
    "rent-trend": analytics.rent_trend,
    "dwelling-mix": analytics.dwelling_mix,
    "rental-demand": analytics.rental_demand,
    "top-occupations": analytics.top_occupations,
    "affordability": analytics.affordability_ranking,
    "suburb-snapshot": analytics.suburb_snapshot,
    "market-trend": analytics.market_trend_by_type,
    "occupation-growth": analytics.occupation_growth,
    "rent-quantiles": analytics.market_rent_quantiles,
    "trend-fit": modelling.rent_growth_trend_fit,
    "forecast": modelling.rent_forecast_next_quarter,
    "segments": modelling.suburb_rent_clusters,
    "dropped-rent-rows": audits.dropped_rent_rows,
    "lost-bond-rows": audits.lost_bond_rows,
    "revised-values": audits.revised_quarter_values,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rentscope", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="a job name, or 'list'")
    parser.add_argument("--data", help="folder holding the raw Parquet datasets")
    parser.add_argument("--out", help="write the job's rows here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data:
        parser.error("give a known job (see 'list') and --data")
    spark = get_session(f"rentscope {args.job}")
    if args.job == "test-marts":
        report = quality.run_mart_tests(spark, args.data)
        failed = report.where("status = 'fail'").count()
    else:
        report, failed = JOBS[args.job](spark, args.data), 0
    if args.out:
        report.write.mode("overwrite").parquet(args.out)
    else:
        report.show(args.show, truncate=False)
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
