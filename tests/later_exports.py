"""Build subsequent exports by applying a dataset's change logs with DuckDB."""

from pathlib import Path

import duckdb

from tests.made_up_shop import EXPORTED_TABLES
from tillhouse.schemas import identity
from tillhouse.sources.changes import CHANGE_LOGS
from tillhouse.sources.export import export_file


def write_incremental_exports(data_dir: str, output_dir: Path) -> dict[int, str]:
    """Write exports 2 and 3, and return the directories of exports 1-3 keyed by export number."""
    export_dirs = {1: data_dir}
    for export_number in (2, 3):
        (output_dir / str(export_number)).mkdir()
        export_dirs[export_number] = str(output_dir / str(export_number))
        for source in EXPORTED_TABLES:
            query = f"FROM '{export_dirs[export_number - 1]}/{export_file(source)}' AS earlier"
            if source in CHANGE_LOGS:
                (change_log, source_filter), keys = CHANGE_LOGS[source], identity(
                    source
                )
                latest_changes = f"""
                    FROM '{data_dir}/{change_log}.parquet' WHERE export_number = {export_number} AND {source_filter}
                    QUALIFY change_id = max(change_id) OVER (PARTITION BY {", ".join(keys)})
                """
                join_conditions = (
                    f"earlier.{key} IS NOT DISTINCT FROM change.{key}" for key in keys
                )
                query += f"""
                    ANTI JOIN ({latest_changes}) AS change ON {" AND ".join(join_conditions)} UNION ALL
                    SELECT {", ".join(duckdb.sql(query).columns)} FROM ({latest_changes}) WHERE NOT is_removal
                """
            duckdb.sql(query).write_parquet(
                f"{export_dirs[export_number]}/{export_file(source)}"
            )
    return export_dirs
