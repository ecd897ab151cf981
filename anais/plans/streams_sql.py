"""Reference SQL (DuckDB) for the final state of the streaming counts.

Once every export row has arrived, the streamed records table equals the
batch current records, so the counts equal the batch counts over them.
"""

from anais.plans.audit_sql import DOMAINS_CTE
from anais.plans.names_sql import AUTHOR_MENTIONS_CTE
from anais.plans.records_sql import CURRENT_RECORDS_CTE

# Current records per e-mail domain.
DOMAIN_RECORD_COUNTS_SQL = f"""WITH {CURRENT_RECORDS_CTE}, {DOMAINS_CTE}
SELECT domain, count(*) AS n_records FROM record_domains GROUP BY domain"""

# Mentions per non-empty folded author name.
AUTHOR_MENTION_COUNTS_SQL = f"WITH {AUTHOR_MENTIONS_CTE} SELECT autor, n FROM rollup"
