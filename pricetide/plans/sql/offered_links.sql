-- The competitor links that the offers show, with the last run that showed each.
-- uses: rival_offers
select p.id, o.extcode, o.idrival, max(o.run_at) as seen_at
from rival_offers o
join products p using (code)
where trim(o.extcode, ' ') <> ''
group by all
