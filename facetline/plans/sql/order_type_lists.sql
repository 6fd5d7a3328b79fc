-- Sorted distinct line types of each current storefront order.
select id as order_id, string_agg(type, ' + ' order by type) as types
from (select distinct id, l.type as type from (select id, unnest(line_items) as l from shop)) where type is not null group by id
