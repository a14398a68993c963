SELECT mandateid AS MandateId, mandatename AS MandateName, mandaterights AS MandateRights,
    typeofrule AS TypeOfRule, ruleprio AS RulePrio, allwriters AS AllWriters,
    inclwriter AS InclWriter
FROM code_lists
WHERE kind = 'mandate'
