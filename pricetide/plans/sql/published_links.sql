-- The competitor links after the offers are published.
-- uses: offered_links
select
    id,
    extcode,
    idrival,
    if(seen_at is null, lastupd, timestamptz '2024-03-25 00:00:00+00') as lastupd
from competitor_links
full join offered_links using (id, extcode, idrival)
