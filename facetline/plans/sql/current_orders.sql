-- Current storefront and ERP orders, orders of both sides as one, and valid sales: the start of other statements.
with shop as (
  select * from shop_orders where id is not null
  qualify row_number() over (partition by id order by updated_at desc nulls last, _db_updated_at desc nulls last) = 1),
newest_erp as (
  select * from erp_orders where name is not null
  qualify row_number() over (partition by name order by modified desc nulls last, _db_updated_at desc nulls last) = 1),
erp as (
  select * from newest_erp where docstatus <> 2 and not exists (
    select 1 from deleted_docs where deleted_doctype = 'Sales Order' and coalesce(restored, 0) = 0 and deleted_name = newest_erp.name)),
claims as (
  select name, shop_id from (select name, modified, try_cast(trim(haravan_order_id) as bigint) as shop_id from erp
                             where regexp_full_match(trim(haravan_order_id), '[0-9]+'))
  qualify row_number() over (partition by shop_id order by modified desc, name desc) = 1),
unified as (
  select coalesce(e.name, s.id::varchar) as order_id, e.name as erp_order_id, s.id as haravan_order_id,
         coalesce(s.order_number, e.order_number) as order_number, s.source_name as sales_channel,
         coalesce(e.customer, s.customer.id::varchar) as customer_id,
         coalesce(e.split_order_group, s.customer.id::varchar) as split_order_group,
         coalesce(s.total_price, e.total_amount) as total_price, s.cancelled_status, s.confirmed_status, s.tags,
         coalesce(s.created_at, e.creation) as created_at, e.net_total, e.total_qty
  from shop s full join (select erp.*, shop_id from erp left join claims using (name)) e on e.shop_id = s.id),
valid as (
  select *, (created_at + interval 7 hour)::date as order_date from unified
  where order_number like 'ORDER%' and sales_channel not in ('sendo', 'harafunnel') and sales_channel not like '%bhsc%'
    and cancelled_status = 'uncancelled' and confirmed_status = 'confirmed'
    and (tags is null or tags not like '%Lên bù cho đơn SO%') and total_price > 120000),
teams as (
  select *, sum(allocated_percentage) over (partition by erp_order_id) as order_total_percentage
  from (select name as erp_order_id, unnest(sales_team, recursive := true) from (select name, sales_team from erp))
  where trim(sales_person) <> '')
