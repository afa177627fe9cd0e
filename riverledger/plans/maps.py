"""Basin outlines and the monthly status maps rendered from them."""

from pyspark.sql import DataFrame, SparkSession

from riverledger.archive import Archive
from riverledger.execution import LookupTable, run_concurrently
from riverledger.jobs import products, publish
from riverledger.operators import cell_weights, maps, shapes
from riverledger.plans.status import grade_new_months
from riverledger.sources.inputs import InputTables
from riverledger.sources.workspace import Workspace


def _load_status_and_pixel_cover(
    data_dir: str, workspace: Workspace
) -> list[DataFrame]:
    return run_concurrently(
        workspace.spark,
        lambda: LookupTable(
            grade_new_months(workspace.spark, data_dir, workspace.root)
        ).for_join(),
        lambda: products.refresh_pixel_coverage(
            Archive(workspace.spark, data_dir, workspace.root)
        ),
    )


def _write_and_read_tiles(data_dir: str, workspace: Workspace) -> DataFrame:
    basin_status, _ = _load_status_and_pixel_cover(data_dir, workspace)
    products.write_maps(basin_status, workspace)
    return workspace.map_tiles.read()


def decode_basin_shapes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decode basin outlines and return their part and point counts, bounds and area in square degrees.

    An outline is `ok`, `absent`, `empty` or `unreadable`. Unreadable outlines are quarantined without failing the job.
    """
    raw_shapes = InputTables(spark, data_dir)["basin_shapes"]
    return shapes.describe(
        products.decode_outlines(raw_shapes, Workspace.open(spark, work_dir))
    )


def basin_pixel_cover(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rasterize the outlines, returning one row per basin and map pixel with a nonzero overlap area.

    Pixels touched only at the boundary are excluded. `on_top` flags the basin with the highest draw order in
    each pixel.
    """
    raw_shapes = InputTables(spark, data_dir)["basin_shapes"]
    return maps.with_top_basin(
        products.build_pixel_coverage(raw_shapes, Workspace.open(spark, work_dir))
    ).drop("draw_order")


def paint_status_maps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Render the status map for each due month and return its coloured pixels as stored.

    Where classified basins overlap, the highest draw order determines the colour, with ties broken by highest id.
    """
    return maps.unpack_tiles(
        _write_and_read_tiles(data_dir, Workspace.open(spark, work_dir))
    )


def status_map_tiles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Render the status maps and return the pixel counts and band sums of each 512 by 512 pixel tile."""
    return maps.tile_inventory(
        _write_and_read_tiles(data_dir, Workspace.open(spark, work_dir))
    )


def publish_status_maps(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    published_dir: str | None = None,
) -> DataFrame:
    """Render the new months, copy new or changed maps to the published directory, and list the published tiles."""
    workspace = Workspace.open(spark, work_dir)
    workspace.attach(published_dir=published_dir)
    published = workspace.published()
    _write_and_read_tiles(data_dir, workspace)
    publish.publish_folders(
        workspace.map_tiles, published.map_tiles, workspace.map_tiles.folder_values()
    )
    return maps.tile_inventory(published.map_tiles.read())


def status_map_overviews(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Downsample the status maps by factors of 2, 4 and 8 for zoomed-out views.

    Each block takes the most frequent class among its coloured full-resolution pixels. Ties go to the drier class.
    """
    return maps.overviews(
        maps.paint(
            *_load_status_and_pixel_cover(data_dir, Workspace.open(spark, work_dir))
        )
    )


def status_area_shares(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each status class's area in square kilometres and its share of the month's map."""
    return maps.area_shares(
        maps.paint(
            *_load_status_and_pixel_cover(data_dir, Workspace.open(spark, work_dir))
        )
    )


def build_basin_grid_weights(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build a runoff weight table from the outlines: the exact area of each basin in each 0.25 degree cell.

    `cell_id` is null for cells missing from the runoff grid. Basins whose outline yields no weights are reported.
    """
    inputs = InputTables(spark, data_dir)
    workspace = Workspace.open(spark, work_dir)
    outlines = products.decode_outlines(inputs["basin_shapes"], workspace)
    workspace.basin_weights.overwrite(
        cell_weights.with_cell_id_and_area(
            cell_weights.compute_cell_shares(outlines), inputs["runoff_grid"]
        )
    )
    weights = workspace.basin_weights.read()
    workspace.report(
        "basins_without_weights",
        outlines.select("basin_id", "verdict").join(weights, "basin_id", "left_anti"),
    )
    return weights
