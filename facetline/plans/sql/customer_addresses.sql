-- Address book: current orders grouped by customer and normalised address; the newest order names the default.
with cur as (
  select * from shop_orders qualify row_number() over (partition by id order by updated_at desc, _db_updated_at desc) = 1),
sent as (
  select customer.id as customer_id, id, created_at, shipping_address as a,
         [lower(trim(nfc_normalize(coalesce(shipping_address.name, '')))), lower(trim(nfc_normalize(coalesce(shipping_address.phone, '')))),
          lower(trim(nfc_normalize(coalesce(shipping_address.province, ''))))] as k
  from cur where customer.id is not null),
numbered as (
  select *, count(*) over (partition by customer_id, k) as orders, row_number() over (partition by customer_id, k order by created_at desc, id desc) as at_address,
         row_number() over (partition by customer_id order by created_at desc, id desc) as at_all
  from sent where k <> ['', '', ''])
select customer_id, a.name as full_name, a.phone as phone, a.province as province, orders, created_at as last_used_at, at_all = 1 as is_default
from numbered where at_address = 1
