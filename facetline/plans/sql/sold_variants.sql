-- Distinct sold variants over every landed order version.
select l.variant_id, any_value(l.product_id) as product_id
from (select unnest(line_items) as l from shop_orders)
where l.variant_id is not null
group by l.variant_id
