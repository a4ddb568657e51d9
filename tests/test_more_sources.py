"""Sources whose pages the shared tables do not hold, on pages made up for the tests."""

import datetime as dt

from synth import capture, frame

from listing_lake.plans import jobkey, stjobs, xiaolianbang


def test_xiaolianbang_joins_contacts(spark):
    # Made-up list and contact responses; the phone numbers are not real.
    job = {"id": "7", "title": "传单", "salary": "100", "zjz_type": {"id": "3", "name": "派发", "list_icon": "a.png",
                                                                     "detail_icon": "b.png"}}
    rows = [capture(1, "xiaolianbang", "list", {"error_code": 0, "data": {"list": [job, dict(job, id="8")]}},
                    meta={"city": "武汉"}),
            capture(2, "xiaolianbang", "contact", {"error_code": 0, "data": {"tel": {"tell": "100", "contact": "王"}}},
                    entity_key="7"),
            capture(3, "xiaolianbang", "contact", {"error_code": 1}, entity_key="8"),
            capture(4, "xiaolianbang", "list", {"error_code": 5, "error_message": "busy"})]
    out = xiaolianbang.load(frame(spark, rows))
    jobs = out["jobs"].collect()
    assert [(r["id"], r["city_name"], r["zjz_name"], r["tel"], r["contact"]) for r in jobs] == [
        ("7", "武汉", "派发", "100", "王")]
    assert [r["reason"] for r in out["rejects"].collect()] == ["error_code"]


def test_jobkey_suggestions(spark):
    rows = [capture(1, "jobkey", "suggest", [{"text": "会计助理", "count": "12"}, {"text": "会计", "count": "x"}],
                    meta={"term": "会计"})]
    got = [(r["seed_term"], r["suggestion"], r["suggestion_count"]) for r in
           jobkey.suggestions(frame(spark, rows)).orderBy("position").collect()]
    assert got == [("会计", "会计助理", 12), ("会计", "会计", None)]


def test_stjobs_overview_fields(spark):
    ovw = ("<h3 class='jd-label'>Industry</h3>\n<p>Banking</p><h3 class='jd-label'>Work Region</h3>\n"
           "<p>Singapore - Central</p><h3 class='jd-label'>Job Type</h3>\n<p>Full Time</p>"
           "<ul><li>Min. Education Level : Degree</li><li>Skills : SQL</li><li></ul>"
           "<span>Salary : 3,000</span><strong>Website:</strong> http://acme.example.com<br />")
    doc = {"jobid": "J1", "jobttl": "Analyst", "coym": "Acme", "ovw": ovw, "pstdttme": "13-Jul-2015"}
    out = stjobs.load(frame(spark, [capture(1, "stjobs", "detail", doc), capture(2, "stjobs", "detail",
                                                                                  dict(doc, jobid="J2", coym="ACME"))]))
    j = {r["link_id"]: r for r in out["jobs"].collect()}["J1"]
    assert (j["industry"], j["work_area"], j["job_type"], j["education"], j["skills"], j["salary"],
            j["company_url"], j["post_date"]) == ("Banking", "Central", 1, "Degree", "SQL", "3,000",
                                                  "http://acme.example.com", dt.date(2015, 7, 13))
    assert [r["company_name"] for r in out["companies"].collect()] == ["Acme"]


def test_duox_school_defaults_and_children(spark):
    from listing_lake.plans import duox
    # Made-up school, teacher, course and comment responses; contact phones are not real.
    school = {"id": "5", "schoolFullName": "甲学校", "companyName": None, "mainCourse": "['钢琴', '美术']",
              "provinceName": "湖北", "cityName": "武汉", "zoneName": "洪山", "schoolGps": "114.3,30.5",
              "address": "路1号", "schoolBusiness": "b", "contactName": None, "contactPhone": "1",
              "discription": "d"}
    rows = [capture(1, "duox", "school_list", {"list": [school, dict(school, id="6")]}),
            capture(2, "duox", "school", {"dts": {"schoolBrand": {"brandAward": "金奖"}, "schoolImage": "i.png"}},
                    entity_key="5"),
            capture(3, "duox", "school", "<html>error</html>", entity_key="6"),
            capture(4, "duox", "teachers", {"school": {"teachers": [{"id": "t1", "name": "李", "image": "p"}]}},
                    entity_key="5"),
            capture(5, "duox", "courses", {"list": [{"id": "c1", "courseName": "钢琴课", "gps": "1,2"}]},
                    entity_key="5"),
            capture(6, "duox", "comments", {"comments": [{"id": "m1", "commentText": "好"}]}, entity_key="5",
                    meta={"name": "甲学校"})]
    out = duox.load(frame(spark, rows))
    schools = {r["id"]: r for r in out["schools"].collect()}
    assert schools["5"]["brandAward"] == "金奖" and schools["5"]["main_course"] == "钢琴,美术"
    assert schools["6"]["brandAward"] == "" and schools["6"]["school_image"] == ""
    assert (schools["5"]["lng"], schools["5"]["lat"], schools["5"]["company_name"]) == ("114.3", "30.5", "")
    assert [r["teacher_name"] for r in out["teachers"].collect()] == ["李"]
    assert [(r["course_name"], r["lng"], r["address"]) for r in out["courses"].collect()] == [("钢琴课", "1", "")]
    assert [(r["s_name"], r["comment_text"]) for r in out["comments"].collect()] == [("甲学校", "好")]
    assert duox.list_offsets(3) == [0, 21, 41]


def test_efinancial_itemprops_and_contacts(spark):
    from listing_lake.plans import singapore_labelled
    # A made-up detail page; the contact details are invented.
    page = ('<h1 itemprop="title">Trader</h1><span itemprop="baseSalary">Negotiable</span>'
            '<span itemprop="address">Singapore</span><span itemprop="employmentType">Permanent, Full time</span>'
            '<span itemprop="name">Bank Co</span><span itemprop="datePosted">1st Jul 2015</span>'
            '<ul><li><label>Contact:</label> Ms Tan</li><li><label>Phone:</label> 000</li></ul>')
    rows = [capture(1, "efinancial", "detail", page, url="http://ef.example.com/trader.id00123?x=1"),
            capture(2, "efinancial", "detail", page.replace("1st Jul 2015", ""), url="http://ef.example.com/a.id7?x")]
    jobs = {r["link_id"]: r for r in singapore_labelled.efinancial(frame(spark, rows))["jobs"].collect()}
    j = jobs["123"]
    assert (j["job_title"], j["salary"], j["company_name"], j["job_type"], j["employment_type"], j["contact"],
            j["phone"], j["publish_time"]) == ("Trader", "Negotiable", "Bank Co", 1, 3, "Ms Tan", "000",
                                               dt.datetime(2015, 7, 1))
    assert jobs["7"]["publish_time"] == dt.datetime(2015, 7, 15, 12)


def test_monster_requires_script_id(spark):
    from listing_lake.plans import singapore_labelled
    # Made-up detail pages: the second has no id in its script and is dropped.
    page = ("<script>\nvar foldr = 'M9';\n</script><div class=\"ns_jd_headingbig hl\"><h1><strong>Chef</strong></h1>"
            "</div><span class=\"ns_comp_name\">Food Co</span><div><h2><strong>Locations </strong></h2></div>\n"
            "<div class=\"ns_jobsum_txt\">Singapore </div><div><h2><strong>Summary </strong></h2></div>\n"
            "<div class=\"ns_jobsum_txt\">Cook</div><div class=\"ns_jobdesc hl\">job text</div>"
            "<div class=\"ns_jobdesc hl\">company text</div>")
    rows = [capture(1, "monster", "detail", page), capture(2, "monster", "detail", page.replace("var foldr", "x"))]
    out = singapore_labelled.monster(frame(spark, rows))
    jobs = out["jobs"].collect()
    assert [(r["link_id"], r["job_title"], r["company_name"], r["location"], r["job_desc"]) for r in jobs] == [
        ("M9", "Chef", "Food Co", "Singapore", 'Cook<p><div class="ns_jobdesc hl">job text</div>')]
    assert [r["company_desc"] for r in out["companies"].collect()] == ['<div class="ns_jobdesc hl">company text</div>']


def test_mytechlogy_pages(spark):
    from listing_lake.plans import singapore_labelled
    # A made-up detail page.
    page = ('<input type="hidden" id="uid" value="U5"><h1 class="entry-title mt_title1">Dev</h1>'
            '<span class="entry-author">Tech Co</span><table><tr><td class="l">Location</td>\n'
            '<td class="v">Singapore, Central</td></tr><tr><td class="l">Posted</td>\n<td class="v">13-Jul-2015</td>'
            '</tr></table>')
    jobs = singapore_labelled.mytechlogy(frame(spark, [capture(1, "mytechlogy", "detail", page)]))["jobs"].collect()
    assert [(r["link_id"], r["job_title"], r["company_name"], r["city_name"], r["publish_time"], r["salary"])
            for r in jobs] == [("U5", "Dev", "Tech Co", "Singapore", dt.datetime(2015, 7, 13), "")]


def test_amazon_books_and_queue(spark):
    from listing_lake.plans import amazon
    # A made-up product page and category list.
    page = ('<span id="productTitle"> 小王子 </span><div id="byline"> 某 作者\n</div><span id="price">￥25.00</span>'
            '<div id="productDetails"><table><tr><td class="bucket"><div class="content"><ul>'
            '<li><b>Publisher:</b> 甲出版社; 第1版 (2015年7月1日)</li><li><b>Paperback:</b> 96 pages</li>'
            '<li><b>ISBN-13:</b> 9787000000001</li></ul></div></td></tr></table></div>')
    rows = [capture(1, "amazon", "detail", page, entity_key="B01"),
            capture(3, "amazon", "search", '<ul><li data-asin="B01"></li></ul>', entity_key="9787000000001"),
            capture(2, "amazon", "list", '<ul><li data-asin="B01"></li><li data-asin="B02"></li></ul>',
                    meta={"category_path": "n:1", "path_name": "图书 : 少儿"})]
    queue = spark.createDataFrame([(1, "9787000000001", 0), (2, "x", 2)], "pkid bigint, isbn string, status int")
    out = amazon.load(frame(spark, rows), queue)
    b = out["books"].collect()
    assert [(r["product_id"], r["product_name"], r["author_name"], r["publisher"], r["version_num"],
             r["publish_date"], r["binding"], r["number_of_pages"], r["standard_id"], r["sale_price"], r["pkid"])
            for r in b] == [("B01", "小王子", "某作者", "甲出版社", "1", "2015年7月1日", "Paperback", "96 pages",
                             "9787000000001", "25.00", 1)]
    assert sorted(r["product_id"] for r in out["categories"].collect()) == ["B01", "B02"]
    assert sorted((r["pkid"], r["status"]) for r in out["queue"].collect()) == [(1, 1), (2, 2)]
