-- Sold quantity per product over uncancelled current orders, earrings as pairs.
with cur as (
  select * from (
    select *, row_number() over (partition by id order by updated_at desc nulls last,
                                 _db_updated_at desc nulls last) as rn
    from shop_orders where id is not null) where rn = 1),
lines as (select unnest(line_items) as l from cur where cancelled_status = 'uncancelled')
select l.product_id,
       round(sum(case when l.type = 'Bông tai' then l.quantity / 2.0 else l.quantity end)::decimal(38,4))::bigint
         as sold_qty
from lines where l.product_id is not null
group by l.product_id
