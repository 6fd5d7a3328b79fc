-- Numbers of payments and fulfilments, the latest of each, and what was captured.
select id as order_id, coalesce(len(transactions), 0) as transaction_count, coalesce(len(fulfillments), 0) as fulfillment_count,
       transactions[1].gateway as latest_gateway, transactions[1].kind as latest_kind, fulfillments[1].status as latest_fulfillment_status,
       fulfillments[1].carrier_status_name as carrier_status,
       coalesce((select sum(t.amount) from (select unnest(transactions) as t) where t.kind in ('capture', 'sale')), 0) as paid_total
from shop
