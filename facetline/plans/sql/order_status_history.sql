-- Runs of equal statuses over each order's versions, one version per update time.
with versions as (
  select * from shop_orders where id is not null
  qualify row_number() over (partition by id, updated_at order by _db_updated_at desc) = 1),
marked as (
  select *, concat(coalesce(financial_status, '?null'), '|', coalesce(fulfillment_status, '?null'), '|', coalesce(cancelled_status, '?null')) as state
  from versions),
starts as (select * from marked qualify state is distinct from lag(state) over (partition by id order by updated_at))
select id as order_id, updated_at as valid_from, lead(updated_at) over (partition by id order by updated_at) as valid_to,
       financial_status, fulfillment_status, cancelled_status from starts
