-- The competitor links, each dated by when it was last seen.
-- uses: offered_links
select id, extcode, idrival, greatest(lastupd, seen_at) as lastupd
from competitor_links
full join offered_links using (id, extcode, idrival)
