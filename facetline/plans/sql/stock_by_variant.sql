-- Stock of each variant over its locations, from the latest readings.
select variant_id, list(loc_id order by loc_id) filter (qty_available > 0) as locations, sum(qty_available)::bigint as total_available,
       max(loc_id) filter (qty_available > 0) as primary_location
from (select * from stock_levels where loc_id is not null and variant_id is not null
      qualify row_number() over (partition by loc_id, variant_id order by _db_updated_at desc nulls last, qty_onhand desc nulls last,
                                 qty_available desc nulls last, qty_commited desc nulls last, qty_incoming desc nulls last) = 1)
group by variant_id
