import pytest

from tests.made_up_shop import (
    corrupt_shop,
    make_empty_shop,
    skewed,
    generate_valid_shop,
    write_export,
)
from tests.support import get_sample_dir
from tillhouse import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a non-UTC time zone to expose code that assumes UTC."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            # On tiny tables the optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


class _ExportDirs(dict):
    def __missing__(self, name: str) -> str:
        return {"sample": get_sample_dir("sf0.01")}[name]


@pytest.fixture(scope="session")
def exports(tmp_path_factory) -> dict[str, str]:
    """Map names to export directories: sample data and synthetic shops, from valid to corrupted."""
    synthetic_shops = {
        "sound": generate_valid_shop(),
        "flawed": corrupt_shop(generate_valid_shop(seed=1), rate=0.015),
        "wrecked": corrupt_shop(generate_valid_shop(seed=2), rate=0.15),
        "skewed": corrupt_shop(skewed(generate_valid_shop(seed=3)), rate=0.05),
        "empty": make_empty_shop(),
    }
    export_dirs = {
        name: write_export(shop, tmp_path_factory.mktemp(name))
        for name, shop in synthetic_shops.items()
    }
    return _ExportDirs(export_dirs)
