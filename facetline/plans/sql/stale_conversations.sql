-- Conversations with fewer loaded messages than they count, or edited since.
with talks as (
  select * from chat_conversations where id is not null and page_id is not null
  qualify row_number() over (partition by id, page_id order by updated_at desc, _db_updated_at desc, message_count desc) = 1),
counted as (
  select t.id, t.page_id, t.message_count, t.updated_at, count(distinct m.id) as loaded, max(m.inserted_at) as newest
  from talks t left join chat_messages m on m.conversation_id = t.id and m.page_id = t.page_id group by all)
select id as conversation_id, page_id, message_count, loaded as loaded_count,
       case when loaded = 0 then 'new' when message_count > loaded then 'more_messages' else 'edited' end as reason
from counted where message_count > 0 and (loaded = 0 or message_count > loaded or updated_at > newest)
