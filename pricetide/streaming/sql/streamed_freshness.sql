-- Each list's last complete delivery and its number of complete runs.
-- uses: listed_offers
select kodpost, greatest(l.lastupd, max(r.latest)) as lastupd, count(r.latest) as complete_runs
from price_lists l
left join (
    select kodpost, max(dateprice) as latest
    from listed_offers
    group by run_at, kodpost
    having count(distinct code) > 200
) r using (kodpost)
group by kodpost, l.lastupd
