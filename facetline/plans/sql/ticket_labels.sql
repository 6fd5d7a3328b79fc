-- Normalised ticket priority and status with the service-level outcome.
with cur as (
  select * from (
    select *, row_number() over (partition by record_id
                                 order by _db_updated_at desc nulls last, completed_time desc nulls last,
                                          completed_at desc nulls last) as rn
    from tickets where record_id is not null) where rn = 1),
f as (
  select record_id, created_time, completed_at,
         lower(trim(nfc_normalize(ticket_priority))) as p, lower(trim(nfc_normalize(ticket_status))) as s
  from cur),
lab as (
  select record_id, created_time, completed_at,
    case when p like '%gấp%' then 'Critical' when p like '%cần sớm%' then 'High'
         when p like '%bình thường%' or p = 'ảnh hưởng đến công việc trong tuần' then 'Medium'
         when p like '%có thể chờ sau%' then 'Low' else 'Unknown' end as priority,
    case when s like '%ticket mới%' then 'New'
         when s like '%đã tiếp nhận%' or s like '%chờ xử lý%' then 'Accepted'
         when s like '%đang xử lý%' then 'In Progress' when s like '%đang review%' then 'In Review'
         when s like '%chờ phản hồi%' then 'Waiting Response' when s like '%on hold%' then 'On Hold'
         when s like '%đã hoàn thành%' or s like '%closed%' then 'Closed'
         when s like '%đã hủy%' or s like '%cancelled%' then 'Cancelled' else 'Unknown' end as status
  from f)
select record_id, priority, status
from lab
