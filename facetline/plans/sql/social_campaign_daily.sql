-- Campaign x day totals of the newest extract of each ad and day, with CTR and CPC of the sums.
with latest as (
  select * from (
    select *, row_number() over (partition by ad_id, date_start
                                 order by _airbyte_extracted_at desc nulls last, spend desc nulls last,
                                          clicks desc nulls last, impressions desc nulls last) as rn
    from ad_insights where ad_id is not null and date_start is not null) where rn = 1),
acts as (
  select campaign_id, campaign_name, date_start, spend, clicks, impressions,
    coalesce(list_sum([coalesce(try_cast(a.value as double), 0) for a in actions
      if a.action_type = 'onsite_conversion.messaging_conversation_started_7d']), 0) as conversations,
    coalesce(list_sum([coalesce(try_cast(a.value as double), 0) for a in actions
      if a.action_type = 'lead']), 0) as leads,
    coalesce(list_sum([coalesce(try_cast(a.value as double), 0) for a in actions
      if a.action_type = 'link_click']), 0) as link_clicks,
    coalesce(list_sum([coalesce(try_cast(a.value as double), 0) for a in actions
      if a.action_type = 'post_engagement']), 0) as post_engagement
  from latest),
days as (
  select campaign_id, date_start as date, max(campaign_name) as campaign_name, count(*) as ads,
         sum(spend) as spend, sum(clicks) as clicks, sum(impressions) as impressions,
         sum(conversations)::double as conversations, sum(leads)::double as leads,
         sum(link_clicks)::double as link_clicks, sum(post_engagement)::double as post_engagement
  from acts group by campaign_id, date_start)
select *,
       case when impressions > 0 then clicks::double / impressions * 100 else 0 end as ctr,
       case when clicks > 0 then spend::double / clicks else 0 end as cpc
from days
