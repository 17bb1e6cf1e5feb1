-- Days with a successful logon ranked by failed-logon z-score.
WITH base AS (
  SELECT DstDomain, DstUser,
         avg(coalesce(FailedLogons, 0)::DOUBLE) AS fm, stddev_samp(coalesce(FailedLogons, 0)::DOUBLE) AS fs,
         avg(coalesce(SuccessfulLogons, 0)::DOUBLE) AS sm, stddev_samp(coalesce(SuccessfulLogons, 0)::DOUBLE) AS ss,
         avg(coalesce(ComputersSuccessfulAccess, 0)::DOUBLE) AS cm, stddev_samp(coalesce(ComputersSuccessfulAccess, 0)::DOUBLE) AS cs,
         avg(coalesce(SrcIpSuccessfulAccess, 0)::DOUBLE) AS im, stddev_samp(coalesce(SrcIpSuccessfulAccess, 0)::DOUBLE) AS "is"
  FROM logon_daily WHERE DstDomain IS NOT NULL AND DstUser IS NOT NULL
  GROUP BY DstDomain, DstUser),
zscores AS (
  SELECT d.row_id, d.DstDomain, d.DstUser, d.Date,
    CASE WHEN d.FailedLogons IS NULL THEN 0.0
         WHEN b.fs IS NULL OR b.fs = 0 OR b.fm IS NULL THEN CASE WHEN d.FailedLogons = 0 THEN 0.0 ELSE log10(d.FailedLogons + 1.0) END
         ELSE log10(1.0 + greatest(0.0, (d.FailedLogons - b.fm) / b.fs)) END AS FailedLogons_zscore,
    CASE WHEN d.SuccessfulLogons IS NULL THEN 0.0
         WHEN b.ss IS NULL OR b.ss = 0 OR b.sm IS NULL THEN CASE WHEN d.SuccessfulLogons = 0 THEN 0.0 ELSE log10(d.SuccessfulLogons + 1.0) END
         ELSE log10(1.0 + greatest(0.0, (d.SuccessfulLogons - b.sm) / b.ss)) END AS SuccessfulLogons_zscore,
    CASE WHEN d.ComputersSuccessfulAccess IS NULL THEN 0.0
         WHEN b.cs IS NULL OR b.cs = 0 OR b.cm IS NULL THEN CASE WHEN d.ComputersSuccessfulAccess = 0 THEN 0.0 ELSE log10(d.ComputersSuccessfulAccess + 1.0) END
         ELSE log10(1.0 + greatest(0.0, (d.ComputersSuccessfulAccess - b.cm) / b.cs)) END AS ComputersSuccessfulAccess_zscore,
    coalesce(d.ComputerDomainsSuccessfulAccess::DOUBLE, 0.0) AS ComputerDomainsSuccessfulAccess,
    CASE WHEN d.SrcIpSuccessfulAccess IS NULL THEN 0.0
         WHEN b."is" IS NULL OR b."is" = 0 OR b.im IS NULL THEN CASE WHEN d.SrcIpSuccessfulAccess = 0 THEN 0.0 ELSE log10(d.SrcIpSuccessfulAccess + 1.0) END
         ELSE log10(1.0 + greatest(0.0, (d.SrcIpSuccessfulAccess - b.im) / b."is")) END AS SrcIpSuccessfulAccess_zscore,
    coalesce(d.SrcHostNameSuccessfulAccess::DOUBLE, 0.0) AS SrcHostNameSuccessfulAccess,
    d.FailedLogons, d.SuccessfulLogons
  FROM logon_daily d LEFT JOIN base b ON d.DstDomain = b.DstDomain AND d.DstUser = b.DstUser)
SELECT row_id, DstDomain, DstUser, Date, FailedLogons, FailedLogons_zscore,
       row_number() OVER (ORDER BY round(FailedLogons_zscore, 12) DESC NULLS FIRST, DstDomain ASC NULLS FIRST,
                          DstUser ASC NULLS FIRST, Date ASC NULLS FIRST, row_id ASC NULLS FIRST)::BIGINT AS rank
FROM zscores WHERE SuccessfulLogons > 0
