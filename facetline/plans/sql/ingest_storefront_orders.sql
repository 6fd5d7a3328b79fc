-- Current storefront order record per id.
select * exclude (rn) from (
  select *, row_number() over (partition by id order by updated_at desc nulls last,
                               _db_updated_at desc nulls last) as rn
  from shop_orders where id is not null and updated_at is not null) where rn = 1
