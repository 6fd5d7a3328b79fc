-- Pairs of products by a self-join of distinct order products, with confidence, lift and rank.
with cur as (
  select * from shop_orders qualify row_number() over (partition by id order by updated_at desc, _db_updated_at desc) = 1),
items as (
  select distinct id, l.product_id as p from (select id, unnest(line_items) as l from cur where cancelled_status = 'uncancelled') where l.product_id is not null),
sold as (select p, count(*) as n from items group by p),
pairs as (select a.p as product_id, b.p as companion_id, count(*) as baskets from items a join items b on a.id = b.id and a.p <> b.p group by all)
select product_id, companion_id, baskets, baskets / s.n as confidence, (baskets / s.n) / (c.n / (select count(distinct id) from items)) as lift,
       row_number() over (partition by product_id order by baskets desc, c.n, companion_id) as companion_rank
from pairs join sold s on s.p = product_id join sold c on c.p = companion_id
