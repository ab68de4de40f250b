-- Copies and films per status, spelling variants merged.
SELECT lower(trim(nfc_normalize(status), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS status,
       count(*) AS copies, count(DISTINCT idfilm) AS films
FROM etlnosniki
GROUP BY 1
