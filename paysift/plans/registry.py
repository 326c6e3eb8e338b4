"""Export bundles from a table to individual folders and verify that they reload correctly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.models.bundle import (
    Bundle,
    IncompleteBundleError,
    filter_complete_bundles,
    load_bundle,
    map_bundle_groups,
    save_bundle,
)
from paysift.runtime import create_small_dataframe
from paysift.sources import files

_STATUS_SCHEMA = (
    "bundle_name string, missing string, loadable boolean, is_live boolean, model_name string,"
    " threshold double, tuned_f1 double"
)


def bundle_folder(output: str, name: str) -> str:
    """Return a bundle's folder, sanitizing the name to limit length and prevent path traversal."""
    return f"{output}/bundle-{files.safe_folder_name(name)}"
