"""The three daily feeds."""

from supplyops.curation.inventory import InventoryFeed
from supplyops.curation.procurement import ProcurementFeed
from supplyops.curation.shipments import ShipmentFeed

INVENTORY = InventoryFeed()
SHIPMENTS = ShipmentFeed()
PROCUREMENT = ProcurementFeed()

FEEDS = (INVENTORY, SHIPMENTS, PROCUREMENT)
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
