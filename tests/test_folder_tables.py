"""Tables stored as folders of part files load like single files; nothing there gives an empty table."""

from carril.plans.loads import ingest_staging_files
from carril.plans.streams import ingest_arriving_quote_files
from carril.session import new_run_dir
from carril.sources.tables import read_table


def test_folder_of_part_files_loads_every_row(spark, sf_small):
    quotes = read_table(spark, sf_small, "quote_requests")
    folder = new_run_dir(spark, "test_folder_tables")
    quotes.repartition(3).write.parquet(f"{folder}/quote_requests.parquet")
    rows = quotes.count()
    assert ingest_staging_files(spark, folder).count() == rows
    assert ingest_arriving_quote_files(spark, folder).count() == rows
    assert ingest_staging_files(spark, folder, prefix="missing").count() == 0
