"""Query entry points for the composite jobs. Each writes to the output lake and returns a summary of its writes."""

import logging
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from supplyops.catalog import Catalog, StoredCatalog, open_catalog
from supplyops.curation.feeds import FEEDS
from supplyops.functions.dates import run_time
from supplyops.sources.jdbc import Database

log = logging.getLogger(__name__)
