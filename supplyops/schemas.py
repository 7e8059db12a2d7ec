"""Declared schemas of the raw inputs and the curated tables.

Feed fields are listed in file order. The order matters for two reasons: CSV fields are mapped by
position, and it is the final tie-breaker when deduplicating rows with the same key.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


INVENTORY_FIELDS = schema_of(
    item_id=STRING,
    item_name=STRING,
    category=STRING,
    hospital_id=STRING,
    supplier_id=STRING,
    quantity_on_hand=INT,
    reorder_level=INT,
    safety_stock=INT,
    unit_cost=DOUBLE,
    last_restocked_date=STRING,
    record_date=STRING,
)

SHIPMENT_FIELDS = schema_of(
    id=STRING,
    project_code=STRING,
    pq_number=STRING,
    po_so_number=STRING,
    asn_dn_number=STRING,
    country=STRING,
    managed_by=STRING,
    fulfill_via=STRING,
    vendor_inco_term=STRING,
    shipment_mode=STRING,
    pq_first_sent_to_client_date=STRING,
    po_sent_to_vendor_date=STRING,
    scheduled_delivery_date=STRING,
    delivered_to_client_date=STRING,
    delivery_recorded_date=STRING,
    product_group=STRING,
    sub_classification=STRING,
    vendor=STRING,
    item_description=STRING,
    molecule_test_type=STRING,
    brand=STRING,
    dosage=STRING,
    dosage_form=STRING,
    unit_of_measure_per_pack=INT,
    line_item_quantity=INT,
    line_item_value=DOUBLE,
    pack_price=DOUBLE,
    unit_price=DOUBLE,
    manufacturing_site=STRING,
    first_line_designation=STRING,
    weight_kilograms=DOUBLE,
    freight_cost_usd=DOUBLE,
    line_item_insurance_usd=DOUBLE,
)

PROCUREMENT_FIELDS = schema_of(
    order_id=BIGINT,
    order_date_dateorders=STRING,
    shipping_date_dateorders=STRING,
    order_status=STRING,
    order_item_quantity=INT,
    order_item_total=DOUBLE,
    sales=DOUBLE,
    order_profit_per_order=DOUBLE,
    shipping_mode=STRING,
    days_for_shipping_real=INT,
    days_for_shipment_scheduled=INT,
    delivery_status=STRING,
    late_delivery_risk=INT,
    category_name=STRING,
    department_name=STRING,
    product_name=STRING,
    product_price=DOUBLE,
    customer_id=BIGINT,
    customer_country=STRING,
    customer_state=STRING,
    customer_city=STRING,
)

SUPPLIER_FIELDS = schema_of(
    supplier_id=STRING,
    supplier_name=STRING,
    supplier_type=STRING,
    country=STRING,
    state=STRING,
    city=STRING,
    contact_email=STRING,
    contract_start_dt=DATE,
    contract_end_dt=DATE,
    payment_terms=STRING,
    preferred_flag=BOOLEAN,
    reliability_tier=STRING,
    reliability_score=DecimalType(5, 2),
    is_active=BOOLEAN,
)

HOSPITAL_FIELDS = schema_of(
    hospital_id=STRING,
    hospital_name=STRING,
    hospital_type=STRING,
    hospital_region=STRING,
    country=STRING,
    state=STRING,
    city=STRING,
    bed_count=INT,
    is_active=BOOLEAN,
)

# ``landed_at`` is the source file's arrival time in UTC; it is not a field in the file.
RAW_SCHEMAS = {
    "inventory_raw": schema_of(INVENTORY_FIELDS, landed_at=TIMESTAMP),
    "shipments_raw": schema_of(SHIPMENT_FIELDS, landed_at=TIMESTAMP),
    "procurement_raw": schema_of(PROCUREMENT_FIELDS, landed_at=TIMESTAMP),
    "suppliers_raw": schema_of(SUPPLIER_FIELDS, landed_at=TIMESTAMP),
    "hospitals_raw": HOSPITAL_FIELDS,
    "landing_lines": schema_of(
        file_name=STRING,
        line_no=BIGINT,
        entity=STRING,
        line_text=STRING,
        landed_at=TIMESTAMP,
    ),
    "quality_rules": schema_of(
        rule_id=STRING,
        rule_name=STRING,
        entity=STRING,
        rule_type=STRING,
        column_name=STRING,
        key_columns=ArrayType(STRING),
        min_value=DOUBLE,
        max_value=DOUBLE,
        accepted_values=ArrayType(STRING),
        max_age_hours=INT,
        severity=STRING,
        is_active=BOOLEAN,
    ),
    "report_viewers": schema_of(principal_name=STRING, role_name=STRING),
}

CURATED_INVENTORY = schema_of(
    inventory_id=STRING,
    product_id=STRING,
    product_name=STRING,
    category=STRING,
    hospital_id=STRING,
    supplier_id=STRING,
    quantity_on_hand=INT,
    reorder_level=INT,
    safety_stock=INT,
    unit_cost=DOUBLE,
    last_restocked_dt=DATE,
    record_date=DATE,
    stock_status=STRING,
    days_since_restock=INT,
    inventory_value=DOUBLE,
    is_critical_shortage=BOOLEAN,
    restock_urgency_score=INT,
)

CURATED_SHIPMENTS = schema_of(
    shipment_id=STRING,
    supplier_id=STRING,
    supplier_name=STRING,
    hospital_id=STRING,
    destination_country=STRING,
    carrier=STRING,
    product_name=STRING,
    product_group_raw=STRING,
    priority=STRING,
    sla_threshold_days=INT,
    ship_date=DATE,
    expected_delivery_date=DATE,
    actual_delivery_date=DATE,
    planned_transit_days=INT,
    actual_transit_days=INT,
    delivery_delay_days=INT,
    is_sla_met=BOOLEAN,
    delivery_performance=STRING,
    is_critical=BOOLEAN,
    quantity_shipped=INT,
    shipment_cost=DOUBLE,
    cost_per_unit=DOUBLE,
    freight_cost=DOUBLE,
    managed_by=STRING,
    fulfill_via=STRING,
    vendor_inco_term=STRING,
    sub_classification=STRING,
    molecule_test_type=STRING,
    brand=STRING,
    dosage=STRING,
    dosage_form=STRING,
    manufacturing_site=STRING,
    unit_of_measure_per_pack=INT,
    pack_price=DOUBLE,
    weight_kilograms=DOUBLE,
    line_item_insurance_usd=DOUBLE,
)

CURATED_PROCUREMENT = schema_of(
    purchase_order_id=STRING,
    hospital_id=STRING,
    supplier_id=STRING,
    order_date=DATE,
    ship_date=DATE,
    product_name=STRING,
    category=STRING,
    quantity_ordered=INT,
    unit_price=DOUBLE,
    total_order_value=DOUBLE,
    budget_amount=DOUBLE,
    cost_variance_pct=DOUBLE,
    lead_time_days=INT,
    po_status=STRING,
    approval_level=STRING,
    is_sla_met=BOOLEAN,
)

# Audit columns that identify the ETL run that wrote each curated row.
LOAD_AUDIT_FIELDS = schema_of(
    etl_run_date=STRING, etl_job_name=STRING, etl_load_ts=TIMESTAMP
)
