-- Gap-free rank of current orders by creation time.
with cur as (
  select * from (
    select *, row_number() over (partition by id order by updated_at desc nulls last,
                                 _db_updated_at desc nulls last) as rn
    from shop_orders where id is not null) where rn = 1)
select id as order_id,
       row_number() over (order by created_at, id) as rank,
       count(*) over () as total
from cur
