-- Raw logon events rolled up per account and UTC day, copies of an event counted once.
WITH ev AS (
  SELECT DISTINCT ON (event_id) *
  FROM logon_events ORDER BY event_id),
k AS (
  SELECT event_id,
    upper(regexp_replace(TargetDomainName, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS DstDomain,
    lower(regexp_replace(TargetUserName, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS DstUser,
    CAST(timezone('UTC', TimeGenerated) AS DATE) AS Date,
    EventID = 4624 AS ok, lower(Computer) AS comp, IpAddress, WorkstationName
  FROM ev WHERE EventID IN (4624, 4625))
SELECT DstDomain, DstUser, Date,
  count(*) FILTER (WHERE NOT ok)::BIGINT AS FailedLogons,
  count(*) FILTER (WHERE ok)::BIGINT AS SuccessfulLogons,
  count(DISTINCT CASE WHEN ok THEN comp END)::BIGINT AS ComputersSuccessfulAccess,
  count(DISTINCT CASE WHEN ok THEN CASE WHEN strpos(comp, '.') > 0 THEN substr(comp, strpos(comp, '.') + 1) ELSE comp END END)::BIGINT AS ComputerDomainsSuccessfulAccess,
  count(DISTINCT CASE WHEN ok AND IpAddress <> '-' THEN IpAddress END)::BIGINT AS SrcIpSuccessfulAccess,
  count(DISTINCT CASE WHEN ok THEN WorkstationName END)::BIGINT AS SrcHostNameSuccessfulAccess
FROM k
WHERE DstUser IS NOT NULL AND DstUser <> '' AND DstUser <> '-'
GROUP BY DstDomain, DstUser, Date
