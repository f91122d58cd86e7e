"""Bootstrap the retail tables from a transactional database's export files."""

from tillmark.plans.consolidation import consolidate
from tillmark.plans.loading import load_files
from tillmark.plans.retail import publish_views
from tillmark.scratch import in_own_scope
from tillmark.sources.delimited import Dialect
from tillmark.sources.warehouse import Warehouse

# Maps each table to its file or folder name, without the ".tsv" extension.
MASTER_FILES = {
    "people": "people",
    "card_holders": "cards",
    "sku_groups": "groups",
    "skus": "products",
    "analysis_date": "analysis_date",
    "segments": "segments",
}
SALES_FILES = {
    name: name for name in ("store_prices", "card_transactions", "receipt_lines")
}


@in_own_scope
def set_up_retail(warehouse: Warehouse, folder: str, escaped: bool = False) -> None:
    """Load the nine TSV files in ``folder`` and publish the four retail views.

    This run and later ones build the views using the analysis date and segment numbers from the
    files. Rejected rows are quarantined. Reruns load only lines that have not been processed yet.
    """

    def load_tables(files: dict[str, str]) -> None:
        paths = {table: f"{folder}/{name}.tsv" for table, name in files.items()}
        load_files(warehouse, paths, Dialect(escaped=escaped))

    load_tables(MASTER_FILES)
    consolidate(warehouse, ["cards", "product_grid"], keep_stored=True)
    load_tables(SALES_FILES)
    publish_views(warehouse)
