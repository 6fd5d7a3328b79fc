-- Distinct product categories of current ERP orders.
select distinct name || ':' || c.product_category as bridge_key, name as erp_order_id, c.product_category as product_category
from (select name, unnest(product_categories) as c from erp) where trim(c.product_category) <> ''
