"""Run the full job from a settings file and print its report: ``python -m stormlake FILE``."""

import argparse
import logging

from pyspark.sql import SparkSession

from stormlake import Lake, RawZone, Settings, run
from stormlake.plans.workflows import expire, preview_imagery, summarise_by_status


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="stormlake", description="Download, build the lake and report."
    )
    parser.add_argument(
        "settings", help="a TOML file with the fields of stormlake.Settings"
    )
    parser.add_argument(
        "--list-expired",
        type=int,
        metavar="KEEP",
        help="only print the folders that you can delete if each table keeps KEEP old versions",
    )
    args = parser.parse_args()
    settings = Settings.from_toml(args.settings)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stormlake").setLevel(logging.INFO)

    with SparkSession.builder.appName("stormlake").getOrCreate() as spark:
        lake = Lake(spark, settings.lake)
        if args.list_expired is not None:
            raw_zone = RawZone(spark, settings.raw, settings.landing)
            for folder in expire(raw_zone, lake, args.list_expired).left:
                print(folder)
            return
        run(spark, settings)
        summarise_by_status(lake).show(truncate=False)
        preview_imagery(lake).show(truncate=False)


if __name__ == "__main__":
    main()
