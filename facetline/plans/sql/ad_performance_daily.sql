-- Daily ad performance from the newest extract with action columns and guarded ratios.
with latest as (
  select * from (
    select *, row_number() over (partition by ad_id, date_start
                                 order by _airbyte_extracted_at desc nulls last, spend desc nulls last,
                                          clicks desc nulls last, impressions desc nulls last) as rn
    from ad_insights where ad_id is not null and date_start is not null) where rn = 1),
acts as (
  select ad_id, date_start, campaign_id, spend, clicks, impressions,
    coalesce(list_sum([coalesce(try_cast(a.value as double), 0) for a in actions
      if a.action_type = 'onsite_conversion.messaging_conversation_started_7d']), 0) as conversations,
    coalesce(list_sum([coalesce(try_cast(a.value as double), 0) for a in actions
      if a.action_type = 'lead']), 0) as leads,
    coalesce(list_sum([coalesce(try_cast(a.value as double), 0) for a in actions
      if a.action_type = 'link_click']), 0) as link_clicks,
    coalesce(list_sum([coalesce(try_cast(a.value as double), 0) for a in actions
      if a.action_type = 'post_engagement']), 0) as post_engagement
  from latest)
select ad_id, date_start as date, campaign_id, spend, clicks, impressions,
       conversations::double as conversations, leads::double as leads, link_clicks::double as link_clicks,
       post_engagement::double as post_engagement,
       case when impressions > 0 then clicks::double / impressions * 100 else 0 end as ctr,
       case when clicks > 0 then spend::double / clicks else 0 end as cpc,
       case when leads > 0 then spend::double / leads else 0 end as cost_per_lead,
       case when conversations > 0 then spend::double / conversations else 0 end as cost_per_conversation
from acts
