"""Declared schemas of the raw tables, as the loaders land them.

Reading with a declared schema keeps types stable when a landed file drifts,
and lets the Parquet reader prune nested fields.
"""

MONEY = "decimal(20,4)"

SHOP_ORDERS = f"""
id bigint, order_number string, created_at timestamp_ntz, updated_at timestamp_ntz,
cancelled_at timestamp_ntz, source_name string, financial_status string,
fulfillment_status string, cancelled_status string, confirmed_status string,
closed_status string, order_processing_status string, total_price {MONEY},
total_line_items_price {MONEY}, total_discounts {MONEY}, tags string, ref_order_id bigint,
customer struct<id:bigint,first_name:string,last_name:string,email:string,phone:string,
                gender:int,birthday:timestamp_ntz>,
billing_address struct<name:string,phone:string>,
shipping_address struct<name:string,phone:string,province:string>,
line_items array<struct<id:bigint,product_id:bigint,variant_id:bigint,sku:string,barcode:string,
                        name:string,variant_title:string,type:string,quantity:int,price:{MONEY},
                        total_discount:{MONEY}>>,
transactions array<struct<id:bigint,amount:{MONEY},gateway:string,kind:string>>,
fulfillments array<struct<id:bigint,status:string,carrier_status_name:string>>,
_db_updated_at timestamp_ntz
"""

SHOP_PRODUCTS = f"""
id bigint, title string, handle string, product_type string, published_scope string,
updated_at timestamp_ntz,
variants array<struct<id:bigint,title:string,sku:string,barcode:string,price:{MONEY},
                      inventory_advance:struct<qty_onhand:int,qty_commited:int,qty_incoming:int,
                                               qty_available:int>>>,
images array<struct<id:bigint,src:string,position:int,variant_ids:array<bigint>>>,
_db_updated_at timestamp_ntz
"""

STOCK_LEVELS = """
loc_id bigint, variant_id bigint, product_id bigint, qty_onhand int, qty_commited int,
qty_incoming int, qty_available int, _db_updated_at timestamp_ntz
"""

ERP_ORDERS = f"""
name string, creation timestamp_ntz, modified timestamp_ntz, docstatus int, order_number string,
haravan_order_id string, customer string, customer_type string, split_order_group string,
primary_sales_person string, real_order_date date, financial_status string,
fulfillment_status string, total_amount {MONEY}, net_total {MONEY}, paid_amount {MONEY},
total_qty {MONEY},
items array<struct<name:string,idx:int,sku:string,haravan_variant_id:bigint,qty:{MONEY},
                   rate:{MONEY},amount:{MONEY},net_amount:{MONEY},serial_numbers:string,
                   type:string>>,
sales_team array<struct<name:string,sales_person:string,allocated_percentage:decimal(9,4),
                        allocated_amount:{MONEY},incentives:{MONEY}>>,
payment_entry_references string,
product_categories array<struct<product_category:string>>,
sales_order_purposes array<struct<purchase_purpose:string>>,
_db_updated_at timestamp_ntz
"""

STAFF = f"""
name string, sales_person_name string, employee_email string, parent_sales_person string,
is_group int, enabled int, docstatus int, sales_region string, commission_rate string,
targets array<struct<name:string,fiscal_year:string,distribution_id:string,
                     target_amount:{MONEY},target_qty:{MONEY},target_lead_received:int>>,
creation timestamp_ntz, modified timestamp_ntz
"""

LEADS = """
name string, creation timestamp_ntz, modified timestamp_ntz, docstatus int, lead_name string,
status string, qualification_status string, source string, lead_source_platform string,
lead_owner string, region string, budget_lead string, purpose_lead string, email_id string,
mobile_no string, customer string, converted_on timestamp_ntz, first_reach_at timestamp_ntz,
qualified_on timestamp_ntz, _assign array<string>,
pancake_data struct<customer_id:string,page_id:string,conversation_id:string>,
preferred_product_types array<struct<name:string,product_type:string>>,
_db_updated_at timestamp_ntz
"""

DELETED_DOCS = """
name string, creation timestamp_ntz, deleted_doctype string, deleted_name string,
restored int, data string, _db_updated_at timestamp_ntz
"""

CHAT_CONVERSATIONS = """
id string, page_id string, type string, message_count bigint, inserted_at timestamp,
updated_at timestamp, page_customer struct<name:string,gender:string,birthday:string>,
recent_phone_numbers array<struct<phone_number:string>>, last_sent_by struct<id:string>,
tag_histories array<struct<inserted_at:string,
                           payload:struct<action:string,tag:struct<id:bigint,text:string>>>>,
assignee_ids array<string>, _db_updated_at timestamp_ntz
"""

CHAT_MESSAGES = """
id string, conversation_id string, page_id string, inserted_at timestamp, from_id string,
message string, attachments array<string>, _db_updated_at timestamp_ntz
"""

AD_INSIGHTS = f"""
ad_id string, adset_id string, campaign_id string, ad_name string, adset_name string,
campaign_name string, date_start date, spend {MONEY}, clicks bigint, impressions bigint,
actions array<struct<action_type:string,value:string>>, _airbyte_extracted_at timestamp_ntz
"""

JOURNAL_DOCS = f"""
id string, refno string,
data_details array<struct<posted_date:date,account_number:string,
                          corresponding_account_number:string,account_object_name:string,
                          debit_amount:{MONEY},credit_amount:{MONEY}>>,
_db_updated_at timestamp_ntz
"""

TICKETS = """
record_id string, ticket_name string, ticket_priority string, ticket_status string,
created_time timestamp_ntz, completed_at timestamp_ntz, completed_time timestamp_ntz,
_db_updated_at timestamp_ntz
"""

RAW_SCHEMAS = {
    "shop_orders": SHOP_ORDERS,
    "shop_products": SHOP_PRODUCTS,
    "stock_levels": STOCK_LEVELS,
    "erp_orders": ERP_ORDERS,
    "staff": STAFF,
    "leads": LEADS,
    "deleted_docs": DELETED_DOCS,
    "chat_conversations": CHAT_CONVERSATIONS,
    "chat_messages": CHAT_MESSAGES,
    "ad_insights": AD_INSIGHTS,
    "journal_docs": JOURNAL_DOCS,
    "tickets": TICKETS,
}


def ddl(name: str) -> str:
    """Declared schema of a raw table as one DDL line."""
    return " ".join(RAW_SCHEMAS[name].split())
