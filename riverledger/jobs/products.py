"""Build the monthly products: basin thresholds, status classes and status maps."""

from pyspark.sql import DataFrame

from riverledger.archive import Archive
from riverledger.execution import run_concurrently, create_local_df, create_empty_df
from riverledger.functions import grid
from riverledger.operators import basins, maps, series, shapes, status
from riverledger.sources import inventory, supplied
from riverledger.sources.workspace import Workspace

_PIXEL_COVERAGE_CRS_KEY = "cover_crs"


def build_thresholds(
    monthly: DataFrame,
    basin_rivers_df: DataFrame,
    workspace: Workspace,
    rivers: DataFrame | None = None,
) -> DataFrame:
    """Overwrite and return the thresholds table, reporting listed rivers with no history and non-increasing thresholds.

    Pass `rivers`, the rivers present in `monthly`, to avoid an extra scan of `monthly` for the report.
    """

    def write_thresholds() -> DataFrame:
        workspace.thresholds.overwrite(
            status.thresholds(
                basins.compute_monthly_flows(
                    series.slice_days(monthly), basin_rivers_df
                )
            )
        )
        thresholds_df = workspace.thresholds.read()
        workspace.report(
            "thresholds_not_increasing",
            status.find_non_increasing_thresholds(thresholds_df),
        )
        return thresholds_df

    unknown_df = series.unknown_rivers(
        monthly if rivers is None else rivers, basin_rivers_df
    )
    thresholds_df, _ = run_concurrently(
        workspace.spark,
        write_thresholds,
        lambda: workspace.report("listed_rivers_not_stored", unknown_df),
    )
    return thresholds_df


def install_thresholds(archive: Archive) -> DataFrame:
    """Load the supplied thresholds into the workspace and return them, reporting any that are non-increasing."""
    workspace = archive.work
    path = archive.places.thresholds_file

    def load_thresholds() -> None:
        workspace.thresholds.overwrite(supplied.read_thresholds(archive.spark, path))
        workspace.report(
            "thresholds_not_increasing",
            status.find_non_increasing_thresholds(workspace.thresholds.read()),
        )

    workspace.thresholds.rebuild(
        inventory.fingerprint(archive.spark, path), load_thresholds
    )
    return workspace.thresholds.read()


def classify_basins(
    river_months_df: DataFrame, basin_rivers_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Sum monthly river flows by basin and classify them against the stored thresholds."""
    return status.classify_flows(
        basins.sum_river_flows(river_months_df, basin_rivers_df),
        workspace.thresholds.read(),
    )


def decode_outlines(shapes_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Write and return the decoded outlines, reporting unreadable ones along with their raw bytes."""
    workspace.outlines.overwrite(shapes.decode(shapes_df))
    outlines_df = workspace.outlines.read()
    workspace.report(
        "unreadable_shapes",
        shapes_df.join(
            outlines_df.filter("verdict = 'unreadable'"), "basin_id", "left_semi"
        ),
    )
    return outlines_df


def build_pixel_coverage(
    shapes_df: DataFrame, workspace: Workspace, crs: str = grid.CRS
) -> DataFrame:
    """Write and return the pixels each basin covers. Outlines rarely change, so all monthly maps share this table."""
    workspace.pixel_cover.overwrite(
        shapes.covered_pixels(decode_outlines(shapes_df, workspace))
    )
    workspace.note(_PIXEL_COVERAGE_CRS_KEY).write(crs)
    return workspace.pixel_cover.read()


def _build_coverage_from_file(path: str, workspace: Workspace) -> None:
    """Build pixel coverage from an outlines file.

    Outlines are never reprojected, so a file that is not in longitude/latitude is reported and yields empty coverage.
    """
    geometry = supplied.describe_outlines(workspace.spark, path)
    rejected = [(path, geometry.crs, geometry.fault)] if geometry.fault else []
    workspace.report(
        "outlines_refused",
        create_local_df(
            workspace.spark, rejected, "path string, crs string, reason string"
        ),
    )
    if rejected:
        workspace.pixel_cover.overwrite(
            create_empty_df(workspace.spark, workspace.pixel_cover.schema)
        )
    else:
        build_pixel_coverage(
            supplied.read_outlines(workspace.spark, path, geometry),
            workspace,
            geometry.crs,
        )


def refresh_pixel_coverage(archive: Archive) -> DataFrame:
    """Return the pixel coverage, rebuilding it if the outlines changed. Supplied outlines override stored ones."""
    workspace = archive.work
    coverage = archive.work.pixel_cover
    if path := archive.places.outlines_file:
        coverage.rebuild(
            inventory.fingerprint(archive.spark, path),
            lambda: _build_coverage_from_file(path, workspace),
        )
    else:
        coverage.rebuild(
            archive.fingerprint("basin_shapes"),
            lambda: build_pixel_coverage(archive["basin_shapes"], workspace),
        )
    return coverage.read()


def write_maps(status_df: DataFrame, workspace: Workspace) -> None:
    """Render the classified months using the stored pixel coverage, and overwrite only those months' tiles."""
    crs = workspace.note(_PIXEL_COVERAGE_CRS_KEY).read(grid.CRS)
    workspace.map_tiles.replace_partitions(
        maps.paint_tiles(status_df, workspace.pixel_cover.read(), crs), rebalance=False
    )
