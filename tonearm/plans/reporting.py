"""Jobs that refresh the warehouse from the catalog and write reports and home page data."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.catalog import reports
from tonearm.plans.loading import load_delivery
from tonearm.session import run_in_parallel
from tonearm.sources.catalog_store import CatalogStore
from tonearm.sources.tables import Catalog, export_json, store_table
from tonearm.sources.warehouse import Warehouse
from tonearm.workspace import materialize

# Maps each report name to its input (tracks or per-genre statistics) and its transformation.
REPORTS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "Q1": ("tracks", reports.top_tracks),
    "Q2": ("genre_stats", reports.genre_energy),
    "Q3": ("genre_stats", reports.genre_profile),
    "Q4": ("genre_stats", reports.genre_track_counts),
    "Q5": ("tracks", reports.explicit_stats),
    "Q6": ("genre_stats", reports.fastest_genres),
    "Q7": ("genre_stats", reports.danceable_genres),
    "Q8": ("genre_stats", reports.loudest_genres),
    "Q9": ("tracks", reports.duration_buckets),
    "Q10": ("genre_stats", reports.acoustic_genres),
}
WAREHOUSE_TABLES = ("tracks", "artists", "genres")


def refresh_warehouse(
    catalog: Catalog, warehouse: Warehouse, tables: Sequence[str] = WAREHOUSE_TABLES
) -> None:
    """Overwrite the warehouse tables from the current catalog, whether file- or database-backed."""
    warehouse.create()
    copy_jobs = (
        partial(warehouse.replace, table, getattr(catalog, table)) for table in tables
    )
    run_in_parallel(warehouse.spark, *copy_jobs)


def run_reports(
    tracks_df: DataFrame,
    genres_df: DataFrame,
    out: str,
    names: Sequence[str] = tuple(REPORTS),
) -> dict[str, DataFrame]:
    """Write each named report to the table ``<out>/<name>``. The genre reports share one scan."""
    names = list(dict.fromkeys(names))
    if unknown := [name for name in names if name not in REPORTS]:
        raise ValueError(
            f"Unknown report {', '.join(unknown)}; choose from {', '.join(REPORTS)}."
        )

    inputs = {
        "tracks": tracks_df,
        "genre_stats": reports.genre_stats(tracks_df, genres_df),
    }
    if sum(REPORTS[name][0] == "genre_stats" for name in names) > 1:
        inputs["genre_stats"] = materialize(inputs["genre_stats"], "genre_stats")

    def run_report(name: str) -> DataFrame:
        input_name, build_report = REPORTS[name]
        return store_table(build_report(inputs[input_name]), out, name)

    report_dfs = run_in_parallel(
        tracks_df.sparkSession, *(partial(run_report, name) for name in names)
    )
    return dict(zip(names, report_dfs))


def unpivot_reports(results: dict[str, DataFrame]) -> DataFrame:
    """Unpivot reports into one table of ``report``, ``label``, ``measure`` and ``value``."""

    def unpivot_report(name: str, report_df: DataFrame) -> DataFrame:
        label_col, *measures = report_df.drop("rank").columns
        typed_df = report_df.select(
            F.lit(name).alias("report"),
            F.col(label_col).cast("string").alias("label"),
            *(F.col(measure).cast("double") for measure in measures),
        )
        return typed_df.unpivot(["report", "label"], measures, "measure", "value")

    return reduce(
        DataFrame.union,
        (unpivot_report(name, report_df) for name, report_df in results.items()),
    )


def publish_home_page(catalog: Catalog, out: str) -> dict[str, DataFrame]:
    """Export the three home page tables as JSON records under ``out``."""
    tables = {
        "top_tracks": reports.format_top_tracks(reports.top_tracks(catalog.tracks)),
        "genre_profile": reports.genre_profile(
            reports.genre_stats(catalog.tracks, catalog.genres)
        ),
        "totals": reports.compute_catalog_totals(
            catalog.tracks, catalog.artists, catalog.genres
        ),
    }
    export_jobs = (partial(export_json, df, out, name) for name, df in tables.items())
    return dict(zip(tables, run_in_parallel(catalog.tracks.sparkSession, *export_jobs)))


def delivery_to_report(
    raw_df: DataFrame, store: CatalogStore, warehouse: Warehouse, out: str
) -> DataFrame:
    """Load a delivery, refresh the warehouse, and write the genre profile from the warehouse."""
    load_delivery(raw_df, store)
    refresh_warehouse(store.read(), warehouse)
    return run_reports(
        warehouse.table("tracks"), warehouse.table("genres"), out, ["Q3"]
    )["Q3"]
