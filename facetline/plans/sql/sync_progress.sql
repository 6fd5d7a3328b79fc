-- Conversations and messages loaded and still to load, per chat page.
with talks as (
  select * from chat_conversations where id is not null and page_id is not null
  qualify row_number() over (partition by id, page_id order by updated_at desc, _db_updated_at desc, message_count desc) = 1),
counted as (
  select t.id, t.page_id, t.message_count, t.updated_at, count(distinct m.id) as loaded, max(m.inserted_at) as newest
  from talks t left join chat_messages m on m.conversation_id = t.id and m.page_id = t.page_id group by all)
select page_id, count(*) filter (loaded >= message_count) as done, count(*) - count(*) filter (loaded >= message_count) as pending,
       sum(message_count)::bigint as target_messages, sum(least(loaded, message_count))::bigint as loaded_messages,
       (sum(message_count) - sum(least(loaded, message_count)))::bigint as remaining_messages
from counted group by page_id
