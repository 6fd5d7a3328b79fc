-- Month-end stock: every location and variant on a grid of months, with the sums of rises and falls between readings.
with readings as (
  select loc_id, variant_id, _db_updated_at as seen, max(qty_onhand)::bigint as q from stock_levels
  where variant_id is not null and qty_onhand is not null group by all),
moves as (
  select *, date_trunc('month', seen)::date as month,
         q - coalesce(lag(q) over (partition by loc_id, variant_id order by seen), 0) as change from readings),
grid as (
  select loc_id, variant_id, unnest(generate_series(min(month), (select max(month) from moves), interval 1 month))::date as month
  from moves group by loc_id, variant_id),
totals as (
  select g.loc_id, g.variant_id, g.month, coalesce(sum(greatest(change, 0)), 0)::bigint as inward_quantity,
         coalesce(sum(greatest(-change, 0)), 0)::bigint as outward_quantity
  from grid g left join moves m using (loc_id, variant_id, month) group by all),
running as (select *, sum(inward_quantity - outward_quantity) over (partition by loc_id, variant_id order by month)::bigint as closing_quantity from totals)
select loc_id, variant_id, month, closing_quantity - inward_quantity + outward_quantity as opening_quantity,
       inward_quantity, outward_quantity, closing_quantity from running
