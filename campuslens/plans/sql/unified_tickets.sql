-- Feedback cases and development issues in one schema; empty strings count as NULL.
SELECT 'SF' AS tool,
  'https://feedback.example/' || coalesce(substr(NULLIF(id, ''), 1, 15), '') AS ticket_link,
  NULLIF(name, '') AS ticket_name, CAST(dateclosed__c AS DATE) AS end_date,
  NULLIF(status__c, '') AS status, NULLIF(queue__c, '') AS assigned_to, NULLIF(type__c, '') AS type,
  NULLIF(subtype__c, '') AS subtype, NULLIF(college__c, '') AS pdev_team,
  NULLIF(coursename__c, '') AS course_number
FROM feedback_ticket
WHERE submitterrole__c = 'Program Development' AND NULLIF(coursename__c, '') IS NOT NULL
UNION ALL
SELECT 'JIRA', 'https://issues.example/' || coalesce(NULLIF(key, ''), ''), NULLIF(key, ''),
  CAST(full_release AS DATE), NULLIF(status, ''), NULLIF(assignee, ''), NULLIF(dev_project_type, ''),
  CAST(NULL AS VARCHAR), NULLIF(college, ''), NULLIF(course_code, '')
FROM project_issue
